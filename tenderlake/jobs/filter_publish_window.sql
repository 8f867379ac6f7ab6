-- Lines published inside [2026-03-01 00:00, 2026-03-31 00:00].
SELECT * FROM (SELECT source_file, row_ord, id, CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d')
            WHEN regexp_full_match(trim(publishDate), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d-%m-%Y %H:%M')
            WHEN regexp_full_match(trim(publishDate), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d/%m/%Y %H:%M:%S') END AS pub_ts FROM tender_lines)
WHERE pub_ts BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-31 00:00:00'
