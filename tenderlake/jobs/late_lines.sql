-- Tenders first exported more than one day after their publication day.
WITH f AS (SELECT id, try_cast(regexp_extract(source_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS run_day, row_ord, publishDate FROM tender_lines WHERE id IS NOT NULL),
firsts AS (SELECT id, min(run_day) AS first_export_day, arg_min(coalesce(publishDate, chr(0)), (run_day, row_ord)) AS pd FROM f GROUP BY id),
p AS (SELECT id, first_export_day, CASE WHEN regexp_full_match(trim(pd), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(pd), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(pd), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(pd), '%Y-%m-%d')
            WHEN regexp_full_match(trim(pd), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(pd), '%d-%m-%Y %H:%M')
            WHEN regexp_full_match(trim(pd), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(pd), '%d/%m/%Y %H:%M:%S') END AS pub_ts FROM firsts)
SELECT id, pub_ts, first_export_day, (first_export_day - CAST(pub_ts AS DATE))::INTEGER AS delay_days
FROM p WHERE pub_ts IS NOT NULL AND first_export_day - CAST(pub_ts AS DATE) > 1
