-- The five text fields of every line, normalized; name and desc lowered again.
SELECT source_file, row_ord, lower(coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower(name)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '')) AS name, coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower(organism)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS organism,
       coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower(region)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS region, lower(coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower("desc")), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '')) AS "desc", coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower(unit)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS unit
FROM tender_lines
