-- Lines without the columns the tender record never uses.
SELECT source_file, row_ord, id, name, organism, region, publishDate, closeDate, "desc", unit, qty FROM tender_lines
