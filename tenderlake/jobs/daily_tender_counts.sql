-- Tenders per publish day and category code.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT CAST(publishDate AS DATE) AS day, upper(substring(split_part(id, '-', -1), 1, greatest(length(split_part(id, '-', -1)) - 2, 0))) AS code, count(*) AS tenders, count(*) FILTER (WHERE budget > 0) AS with_budget
FROM current GROUP BY 1, 2
