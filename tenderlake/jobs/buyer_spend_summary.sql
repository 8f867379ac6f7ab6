-- Tenders and budgets per buyer and currency.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT organism, currency, count(*) AS tenders, CAST(sum(budget) AS DECIMAL(38,0)) AS total_budget,
       count(*) FILTER (WHERE budget = 0) AS zero_budget, count(*) FILTER (WHERE filtered_out) AS oversized
FROM current GROUP BY 1, 2
