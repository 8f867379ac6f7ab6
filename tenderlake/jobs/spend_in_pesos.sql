-- First announced budget of every tender, in pesos at the latest rate known for its day, per buyer and month.
WITH ranked AS (
    SELECT *, CAST(regexp_extract(source_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day,
           row_number() OVER (PARTITION BY id ORDER BY regexp_extract(source_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1), source_file, row_ord) AS n
    FROM tender_budgets WHERE id IS NOT NULL
), firsts AS (
    SELECT buyer_code, day, upper(trim(currency)) AS unit,
           coalesce(CASE WHEN regexp_full_match(trim(replace(budget, '.', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trunc(try_cast(trim(replace(budget, '.', '')) AS DOUBLE)) AS BIGINT) END, 0) AS amount
    FROM ranked WHERE n = 1
), rates AS (
    SELECT upper(trim(currency)) AS unit, CAST(rate_date AS DATE) AS day, arg_max(pesos, (published_at, rate_id)) AS pesos
    FROM exchange_rates GROUP BY ALL
), priced AS (
    SELECT f.buyer_code, f.day, f.amount * CASE WHEN f.unit = 'CLP' THEN 1 ELSE r.pesos END AS pesos
    FROM firsts f ASOF LEFT JOIN rates r ON f.unit = r.unit AND f.day >= r.day
)
SELECT buyer_code, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS tenders,
       count(*) FILTER (WHERE pesos IS NULL) AS unpriced, sum(pesos) AS total_pesos, max(pesos) AS largest_pesos
FROM priced GROUP BY ALL
