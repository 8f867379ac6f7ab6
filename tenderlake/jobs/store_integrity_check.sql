-- Violations of the stored record rules.
WITH k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn FROM tender_store)
SELECT record_id, rule FROM (
  SELECT record_id, 'null_id' AS rule FROM k WHERE id IS NULL
  UNION ALL SELECT record_id, 'empty_products' FROM k WHERE len(products) = 0
  UNION ALL SELECT record_id, 'flag_mismatch' FROM k WHERE filtered_out <> (prod_count > 30)
  UNION ALL SELECT record_id, 'negative_budget' FROM k WHERE budget < 0
  UNION ALL SELECT record_id, 'close_before_publish' FROM k WHERE closeDate < publishDate
  UNION ALL SELECT record_id, 'bad_link' FROM k WHERE id IS NULL OR link IS NULL OR NOT suffix(link, '=' || id)
  UNION ALL SELECT record_id, 'duplicate_id' FROM k WHERE rn > 1)
