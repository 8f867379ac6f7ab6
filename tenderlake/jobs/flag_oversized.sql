-- Distinct product count per export and tender, flagged above 30.
SELECT source_file, id, count(DISTINCT "desc") AS prod_count, count(DISTINCT "desc") > 30 AS filtered_out
FROM tender_lines WHERE id IS NOT NULL GROUP BY 1, 2
