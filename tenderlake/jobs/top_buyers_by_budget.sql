-- The 20 buyers with the largest total peso budget.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
), t AS (SELECT organism, CAST(sum(budget) AS DECIMAL(38,0)) AS total, count(*) AS tenders FROM current WHERE currency = 'CLP' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, organism) AS INTEGER) AS rank, organism, total, tenders
FROM t ORDER BY total DESC, organism LIMIT 20
