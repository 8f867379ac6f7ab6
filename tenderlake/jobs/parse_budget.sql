-- Whole amount of every budget row.
SELECT source_file, row_ord, coalesce(CASE WHEN regexp_full_match(trim(replace(budget, '.', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(trim(replace(budget, '.', '')) AS DOUBLE)) AS BIGINT) END, 0) AS amount FROM tender_budgets
