-- Stored tenders whose closing date in the latest export differs from the stored one.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
),
f AS (SELECT id, source_file, try_cast(regexp_extract(source_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS run_day,
             arg_min(closeDate, row_ord) FILTER (WHERE closeDate IS NOT NULL) AS ct
      FROM tender_lines WHERE id IS NOT NULL GROUP BY id, source_file),
l AS (SELECT id, arg_max({'ct': ct, 'f': source_file}, (run_day, source_file)) AS x FROM f GROUP BY id)
SELECT c.id, c.closeDate AS stored_close,
       CASE WHEN regexp_full_match(trim(l.x.ct), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(l.x.ct), '%Y-%m-%d %H:%M:%S') END AS latest_close,
       l.x.f AS latest_file
FROM current c JOIN l USING (id)
WHERE c.closeDate IS DISTINCT FROM (CASE WHEN regexp_full_match(trim(l.x.ct), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(l.x.ct), '%Y-%m-%d %H:%M:%S') END)
