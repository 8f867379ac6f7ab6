-- Each line with its tender's distinct product count in the same export.
SELECT l.source_file, l.row_ord, l.id, c.prod_count
FROM tender_lines l JOIN (SELECT source_file, id, count(DISTINCT "desc") AS prod_count
                          FROM tender_lines WHERE id IS NOT NULL GROUP BY 1, 2) c USING (source_file, id)
