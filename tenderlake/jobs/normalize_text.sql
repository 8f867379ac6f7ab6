-- Normalized product description of every line.
SELECT source_file, row_ord, coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower("desc")), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS norm_desc FROM tender_lines
