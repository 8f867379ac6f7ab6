-- Numeric quantity of every line.
SELECT source_file, row_ord, CASE WHEN regexp_full_match(trim(qty), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trim(qty) AS DOUBLE) END AS qty_num FROM tender_lines
