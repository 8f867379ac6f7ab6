-- Tenders with several rows in one budget file.
SELECT source_file, id, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT currency) FILTER (WHERE currency IS NOT NULL)), []) AS currencies,
       count(DISTINCT (currency, budget)) = 1 AS agree,
       nullif(arg_min(coalesce(budget, chr(0)), row_ord), chr(0)) AS first_budget
FROM tender_budgets WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
