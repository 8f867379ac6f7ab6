-- Per export file: rows, repeated rows, tenders, publish range and unparsed dates.
SELECT source_file, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tender_lines d WHERE d.source_file = t.source_file)) AS repeated,
       count(DISTINCT id) AS tenders,
       min(CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d')
            WHEN regexp_full_match(trim(publishDate), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d-%m-%Y %H:%M')
            WHEN regexp_full_match(trim(publishDate), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d/%m/%Y %H:%M:%S') END) AS min_pub, max(CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d')
            WHEN regexp_full_match(trim(publishDate), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d-%m-%Y %H:%M')
            WHEN regexp_full_match(trim(publishDate), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d/%m/%Y %H:%M:%S') END) AS max_pub,
       count(*) FILTER (WHERE publishDate IS NOT NULL AND (CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d')
            WHEN regexp_full_match(trim(publishDate), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d-%m-%Y %H:%M')
            WHEN regexp_full_match(trim(publishDate), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d/%m/%Y %H:%M:%S') END) IS NULL) AS bad_dates
FROM tender_lines t GROUP BY source_file
