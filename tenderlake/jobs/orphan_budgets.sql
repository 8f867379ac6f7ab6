-- Budget rows whose id no export lists.
SELECT source_file, row_ord, id FROM tender_budgets b
WHERE id IS NULL OR NOT EXISTS (SELECT 1 FROM tender_lines l WHERE l.id = b.id)
