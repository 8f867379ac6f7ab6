-- Current tenders and budgets per buyer alias cluster and currency; a stored buyer name that no
-- export line spells is its own cluster.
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
),
current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
), keyed AS (
    SELECT coalesce(c.cluster, t.organism) AS cluster, t.organism, t.currency, t.budget
    FROM current t LEFT JOIN clusters c ON c.node = t.organism
)
SELECT cluster, currency, count(DISTINCT organism) AS buyer_names, count(*) AS tenders,
       CAST(sum(budget) AS DECIMAL(38,0)) AS total_budget
FROM keyed GROUP BY cluster, currency
