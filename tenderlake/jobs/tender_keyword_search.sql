-- Tenders mentioning both 'servicio' and 'aseo', ignoring case and accents.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
), t AS (SELECT id, name, lower(coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower(name || ' ' || array_to_string(list_transform(products, lambda x: x."desc"), ' '))), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '')) AS txt,
                         list_transform(products, lambda x: lower(coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower(x."desc")), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), ''))) AS ds FROM current)
SELECT id, name, len(list_filter(ds, lambda d: d LIKE '%servicio%' AND d LIKE '%aseo%')) AS hits
FROM t WHERE txt LIKE '%servicio%' AND txt LIKE '%aseo%'
