-- Raw buyer spellings grouped transitively: equal normalized forms, or spellings on lines of one tender id.
-- Components come from the transitive closure of the links (a recursive query).
WITH RECURSIVE raw AS (
    SELECT DISTINCT organism AS organism_raw, id FROM tender_lines WHERE organism IS NOT NULL
), forms AS (
    SELECT DISTINCT organism_raw, coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
            strip_accents(lower(organism_raw)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
            '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS form FROM raw
), per_id AS (
    SELECT DISTINCT r.id, f.form FROM raw r JOIN forms f USING (organism_raw) WHERE r.id IS NOT NULL
), edges AS (
    SELECT DISTINCT a.form AS src, b.form AS dst FROM per_id a JOIN per_id b ON a.id = b.id AND a.form <> b.form
), reach(node, label) AS (
    SELECT DISTINCT form, form FROM forms
    UNION
    SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
), clusters AS (
    SELECT node, min(label) AS cluster FROM reach GROUP BY node
)
SELECT f.organism_raw, c.cluster, count(*) OVER (PARTITION BY c.cluster) AS size
FROM forms f JOIN clusters c ON f.form = c.node
