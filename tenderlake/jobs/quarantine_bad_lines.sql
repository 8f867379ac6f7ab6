-- Distinct lines that cannot become part of a tender, with the first reason that applies.
WITH d AS (SELECT DISTINCT * FROM tender_lines),
r AS (SELECT source_file, row_ord,
             CASE WHEN id IS NULL OR trim(id) = '' THEN 'null_id'
                  WHEN (CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d %H:%M:%S')
                 WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(publishDate), '%Y-%m-%d')
                 WHEN regexp_full_match(trim(publishDate), '\d{2}-\d{2}-\d{4} \d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d-%m-%Y %H:%M')
                 WHEN regexp_full_match(trim(publishDate), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(publishDate), '%d/%m/%Y %H:%M:%S') END) IS NULL THEN 'bad_date'
                  WHEN NOT (id LIKE '%L1%' OR id LIKE '%LE%' OR id LIKE '%LP%' OR id LIKE '%LQ%' OR id LIKE '%LR%' OR id LIKE '%CO%' OR id LIKE '%B2%' OR id LIKE '%H2%' OR id LIKE '%I2%') THEN 'bad_code' END AS reason
      FROM d)
SELECT source_file, row_ord, reason FROM r WHERE reason IS NOT NULL
