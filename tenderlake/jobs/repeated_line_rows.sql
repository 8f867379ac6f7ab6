-- Sheet rows present more than once.
SELECT source_file, row_ord, count(*) AS copies FROM tender_lines GROUP BY 1, 2 HAVING count(*) > 1
