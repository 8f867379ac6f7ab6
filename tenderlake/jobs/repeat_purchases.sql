-- Buyers requesting the same product in three or more tenders.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
), p AS (SELECT id, organism, publishDate, unnest(products)."desc" AS d FROM current)
SELECT organism, d AS "desc", count(DISTINCT id) AS tenders, min(publishDate) AS first_publish, max(publishDate) AS last_publish
FROM p WHERE d <> '' GROUP BY 1, 2 HAVING count(DISTINCT id) >= 3
