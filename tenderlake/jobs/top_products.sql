-- The 50 product descriptions listed by most tenders.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
), p AS (SELECT id, unnest(products)."desc" AS d FROM current),
t AS (SELECT d AS "desc", count(DISTINCT id) AS tenders, count(*) AS lines FROM p WHERE d <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY tenders DESC, lines DESC, "desc") AS INTEGER) AS rank, "desc", tenders, lines
FROM t ORDER BY tenders DESC, lines DESC, "desc" LIMIT 50
