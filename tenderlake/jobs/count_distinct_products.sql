-- Distinct raw product descriptions per export and tender.
SELECT source_file, id, count(DISTINCT "desc") AS n_products FROM tender_lines WHERE id IS NOT NULL GROUP BY 1, 2
