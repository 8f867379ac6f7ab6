-- Per export: whether any line passes the category and March 2026 window filters.
SELECT source_file, coalesce(bool_or((id LIKE '%L1%' OR id LIKE '%LE%' OR id LIKE '%LP%' OR id LIKE '%LQ%' OR id LIKE '%LR%' OR id LIKE '%CO%' OR id LIKE '%B2%' OR id LIKE '%H2%' OR id LIKE '%I2%') AND (CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d')
            WHEN regexp_full_match(trim(publishDate), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d-%m-%Y %H:%M')
            WHEN regexp_full_match(trim(publishDate), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d/%m/%Y %H:%M:%S') END) BETWEEN TIMESTAMP '2026-03-01' AND TIMESTAMP '2026-03-31'), false) AS nonempty
FROM tender_lines GROUP BY 1
