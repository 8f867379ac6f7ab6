-- Product descriptions holding at least 1% of all non-empty product elements of the current tenders.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
), p AS (SELECT unnest(products)."desc" AS d FROM current),
c AS (SELECT d AS "desc", count(*) AS n FROM p WHERE d <> '' GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT "desc", CAST(n AS DOUBLE) AS est_lines FROM c, t WHERE n >= total * 0.01
