-- Lines whose id carries an accepted category code.
SELECT source_file, row_ord, id FROM tender_lines WHERE id LIKE '%L1%' OR id LIKE '%LE%' OR id LIKE '%LP%' OR id LIKE '%LQ%' OR id LIKE '%LR%' OR id LIKE '%CO%' OR id LIKE '%B2%' OR id LIKE '%H2%' OR id LIKE '%I2%'
