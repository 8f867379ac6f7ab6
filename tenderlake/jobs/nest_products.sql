-- Ordered product lists per export and tender, one element per distinct sheet row.
WITH d AS (SELECT DISTINCT source_file, row_ord, id, "desc", unit, qty FROM tender_lines WHERE id IS NOT NULL)
SELECT source_file, id, list({'desc': "desc", 'qty': CASE WHEN regexp_full_match(trim(qty), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trim(qty) AS DOUBLE) END, 'unit': unit} ORDER BY row_ord) AS products
FROM d GROUP BY 1, 2
