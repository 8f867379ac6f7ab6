-- One scheduled ingest per feed for run day 2026-03-03: each feed's window starts at its saved
-- watermark day (or one day back, four on Mondays) and ends at the run day; records are built from
-- the feed's exports of that day, the earliest export (feed name, then path) keeps an id, stored ids
-- are left out, and each feed that appends gets the next batch number after the store's largest.
WITH built AS (
WITH saved AS (
    SELECT feed, arg_max(last_run_date, ingest_seq) AS saved FROM run_state GROUP BY feed
), win AS (
    SELECT f.feed,
           coalesce(CAST(CASE WHEN regexp_full_match(trim(s.saved), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                              THEN try_strptime(trim(s.saved)[1:10], '%Y-%m-%d') END AS TIMESTAMP),
                    CAST(DATE '2026-03-03' - CASE WHEN isodow(DATE '2026-03-03') = 1 THEN 4 ELSE 1 END AS TIMESTAMP)) AS window_start
    FROM (SELECT DISTINCT feed FROM fetch_runs) f LEFT JOIN saved s USING (feed)
), lines AS (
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
    SELECT p.* FROM parsed p JOIN win w ON p.export LIKE '%feed=' || w.feed || '/run_date=2026-03-03/%'
    WHERE p.pub_ts BETWEEN w.window_start AND TIMESTAMP '2026-03-03 00:00:00'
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
), first AS (
    SELECT *, regexp_extract(export, 'feed=([^/]+)', 1) AS feed,
           row_number() OVER (PARTITION BY id ORDER BY regexp_extract(export, 'feed=([^/]+)', 1), export) AS rn
    FROM built
), new AS (
    SELECT * FROM first WHERE rn = 1 AND id NOT IN (SELECT id FROM tender_store WHERE id IS NOT NULL)
), seqs AS (
    SELECT feed, (SELECT max(ingest_seq) FROM tender_store) + dense_rank() OVER (ORDER BY feed) AS ingest_seq
    FROM (SELECT DISTINCT feed FROM new)
)
SELECT id, name, organism, region, publishDate, closeDate, prod_count, filtered_out, budget, currency, products,
       control_lic_obs, selected, link, ingest_seq
FROM new JOIN seqs USING (feed)
