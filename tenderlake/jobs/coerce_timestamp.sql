-- Publication and closing times of every line.
SELECT source_file, row_ord, CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d')
            WHEN regexp_full_match(trim(publishDate), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d-%m-%Y %H:%M')
            WHEN regexp_full_match(trim(publishDate), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d/%m/%Y %H:%M:%S') END AS pub_ts, CASE WHEN regexp_full_match(trim(closeDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(closeDate), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(closeDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(closeDate), '%Y-%m-%d')
            WHEN regexp_full_match(trim(closeDate), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(closeDate), '%d-%m-%Y %H:%M')
            WHEN regexp_full_match(trim(closeDate), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(closeDate), '%d/%m/%Y %H:%M:%S') END AS close_ts FROM tender_lines
