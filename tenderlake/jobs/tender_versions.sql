-- Header changes of tenders listed in several exports.
WITH f AS (SELECT id, source_file, try_cast(regexp_extract(source_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS run_day,
                  arg_min({'n': name, 'c': closeDate}, row_ord) AS h
           FROM tender_lines WHERE id IS NOT NULL GROUP BY id, source_file)
SELECT id, count(*) AS n_exports, count(DISTINCT h) AS n_versions,
       arg_min(h, (run_day, source_file)).c AS first_close, arg_max(h, (run_day, source_file)).c AS last_close
FROM f GROUP BY id HAVING count(*) >= 2
