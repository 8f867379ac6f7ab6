-- First non-null value per column, export and tender, in sheet order.
SELECT source_file, id,
       arg_min(name, row_ord) FILTER (WHERE name IS NOT NULL) AS name,
       arg_min(organism, row_ord) FILTER (WHERE organism IS NOT NULL) AS organism,
       arg_min(region, row_ord) FILTER (WHERE region IS NOT NULL) AS region,
       arg_min(publishDate, row_ord) FILTER (WHERE publishDate IS NOT NULL) AS publishDate,
       arg_min(closeDate, row_ord) FILTER (WHERE closeDate IS NOT NULL) AS closeDate,
       arg_min("desc", row_ord) FILTER (WHERE "desc" IS NOT NULL) AS "desc",
       arg_min(unit, row_ord) FILTER (WHERE unit IS NOT NULL) AS unit,
       arg_min(qty, row_ord) FILTER (WHERE qty IS NOT NULL) AS qty
FROM tender_lines WHERE id IS NOT NULL GROUP BY 1, 2
