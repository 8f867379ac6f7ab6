-- Export archive and budget file of every run folder.
WITH l AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS run_dir, min(source_file) AS lines_file, count(*) AS line_rows FROM tender_lines GROUP BY 1),
b AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS run_dir, min(source_file) AS budget_file, count(*) AS budget_rows FROM tender_budgets GROUP BY 1)
SELECT coalesce(l.run_dir, b.run_dir) AS run_dir, lines_file, budget_file, coalesce(line_rows, 0) AS line_rows,
       coalesce(budget_rows, 0) AS budget_rows, lines_file IS NOT NULL AND budget_file IS NOT NULL AS paired
FROM l FULL JOIN b ON l.run_dir = b.run_dir
