SELECT DISTINCT nullif(regexp_extract(source_file, 'feed=([^/]+)', 1), '') AS feed,
       try_cast(nullif(regexp_extract(source_file, 'run_date=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS run_day,
       source_file, row_ord, id, acq_type, name, description, organism, region, publishDate, closeDate, "desc", onu_code, unit, qty
FROM tender_lines
