-- Tenders listed by exports but absent from the store, with the first reason that applies.
WITH missing AS (
    SELECT id, source_file, CAST(regexp_extract(source_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day,
           CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2}|\d{2}-\d{2}-\d{4} \d{2}:\d{2}|\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(trim(publishDate), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%d-%m-%Y %H:%M', '%d/%m/%Y %H:%M:%S']) END AS published
    FROM tender_lines l
    WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tender_store s WHERE s.id = l.id)
)
SELECT id,
       CASE WHEN NOT regexp_matches(id, 'L1|LE|LP|LQ|LR|CO|B2|H2|I2') THEN 'bad_code'
            WHEN count(published) = 0 THEN 'bad_date'
            WHEN count(*) FILTER (WHERE published BETWEEN day - CASE WHEN isodow(day) = 1 THEN 4 ELSE 1 END AND day) = 0 THEN 'outside_window'
            ELSE 'lost' END AS reason,
       count(DISTINCT source_file) AS exports, min(day) AS first_day, max(day) AS last_day
FROM missing GROUP BY id
