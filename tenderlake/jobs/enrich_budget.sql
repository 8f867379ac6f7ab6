-- Lines left-joined to the rows of their paired budget file.
SELECT l.source_file, l.row_ord, l.id, b.row_ord AS budget_row_ord, b.currency, b.budget
FROM tender_lines l LEFT JOIN tender_budgets b
  ON b.source_file = regexp_replace(l.source_file, '\.zip$', '.csv') AND b.id = l.id
