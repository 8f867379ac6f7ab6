-- The store rebuilt from every export: each export's window is its run day minus one day (four on
-- Mondays) to its run day; exports are ranked by run day, then path; each id keeps the record of the
-- earliest export that yields it, with that export's rank as ingest_seq.
WITH built AS (
WITH lines AS (
    SELECT DISTINCT source_file AS export, row_ord, id, name, organism, region,
           publishDate, closeDate, "desc", unit, qty
    FROM tender_lines
    WHERE id LIKE '%L1%' OR id LIKE '%LE%' OR id LIKE '%LP%' OR id LIKE '%LQ%' OR id LIKE '%LR%'
       OR id LIKE '%CO%' OR id LIKE '%B2%' OR id LIKE '%H2%' OR id LIKE '%I2%'
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(publishDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2}|\d{2}-\d{2}-\d{4} \d{2}:\d{2}|\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(trim(publishDate), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%d-%m-%Y %H:%M', '%d/%m/%Y %H:%M:%S']) END AS pub_ts,
           CASE WHEN regexp_full_match(trim(closeDate), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}|\d{4}-\d{2}-\d{2}|\d{2}-\d{2}-\d{4} \d{2}:\d{2}|\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(trim(closeDate), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%d-%m-%Y %H:%M', '%d/%m/%Y %H:%M:%S']) END AS close_ts
    FROM lines
), windowed AS (
    SELECT * FROM parsed
    WHERE pub_ts BETWEEN CAST(CAST(regexp_extract(export, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) - CASE WHEN isodow(CAST(regexp_extract(export, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE)) = 1 THEN 4 ELSE 1 END AS TIMESTAMP)
                     AND CAST(CAST(regexp_extract(export, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS TIMESTAMP)
), counted AS (
    SELECT w.*, c.prod_count
    FROM windowed w
    JOIN (SELECT export, id, count(DISTINCT "desc") AS prod_count FROM windowed GROUP BY export, id) c
      USING (export, id)
), joined AS (
    SELECT c.*, b.row_ord AS budget_ord, b.currency, b.budget
    FROM counted c
    LEFT JOIN tender_budgets b
      ON b.source_file = regexp_replace(c.export, '\.zip$', '.csv') AND b.id = c.id
), cleaned AS (
    SELECT *,
           coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
               strip_accents(lower(name)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
               '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS n_name,
           coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
               strip_accents(lower(organism)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
               '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS n_organism,
           coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
               strip_accents(lower(region)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
               '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS n_region,
           coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
               strip_accents(lower("desc")), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
               '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS n_desc,
           coalesce(trim(regexp_replace(regexp_replace(replace(replace(replace(replace(replace(
               strip_accents(lower(unit)), 'ß', 'ss'), 'º', 'o'), '€', 'EUR'), chr(160), ' '), 'æ', 'ae'),
               '[^\x00-\x7F]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g')), '') AS n_unit,
           CASE WHEN regexp_full_match(trim(qty), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trim(qty) AS DOUBLE) END AS qty_num,
           coalesce(CASE WHEN regexp_full_match(trim(replace(budget, '.', '')), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trunc(try_cast(trim(replace(budget, '.', '')) AS DOUBLE)) AS BIGINT) END, 0) AS amount
    FROM joined
)
SELECT export, id,
       lower(arg_min(n_name, row_ord)) AS name,
       arg_min(n_organism, row_ord) AS organism,
       arg_min(n_region, row_ord) AS region,
       arg_min(pub_ts, row_ord) AS publishDate,
       arg_min(close_ts, row_ord) FILTER (WHERE close_ts IS NOT NULL) AS closeDate,
       any_value(prod_count) AS prod_count,
       any_value(prod_count) > 30 AS filtered_out,
       coalesce(arg_min(amount, budget_ord), 0) AS budget,
       arg_min(currency, budget_ord) FILTER (WHERE currency IS NOT NULL) AS currency,
       list({'desc': lower(n_desc), 'qty': qty_num, 'unit': n_unit} ORDER BY row_ord, budget_ord) AS products,
       '' AS control_lic_obs,
       false AS selected,
       'https://compras-portal.example/ficha?idlicitacion=' || id AS link
FROM cleaned
GROUP BY export, id
), ranks AS (
    SELECT source_file AS export,
           dense_rank() OVER (ORDER BY CAST(regexp_extract(source_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE),
                                       source_file) AS ingest_seq
    FROM (SELECT DISTINCT source_file FROM tender_lines)
), numbered AS (
    SELECT b.*, r.ingest_seq, row_number() OVER (PARTITION BY b.id ORDER BY r.ingest_seq) AS rn
    FROM built b JOIN ranks r USING (export)
)
SELECT id, name, organism, region, publishDate, closeDate, prod_count, filtered_out, budget, currency, products,
       control_lic_obs, selected, link, ingest_seq
FROM numbered WHERE rn = 1
