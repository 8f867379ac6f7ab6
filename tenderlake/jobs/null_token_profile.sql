-- Real nulls and null-like tokens per line column.
WITH v AS (
    SELECT column_name, val FROM tender_lines
    UNPIVOT INCLUDE NULLS (val FOR column_name IN (id, acq_type, name, description, organism, region,
                                                   publishDate, closeDate, "desc", onu_code, unit, qty))
), n AS (SELECT count(*) AS rows FROM tender_lines)
SELECT column_name, any_value(n.rows) AS rows,
       count(*) FILTER (WHERE val IS NULL) AS nulls,
       count(*) FILTER (WHERE trim(val) IN ('', 'NA', 'N/A', 'null', 'None', '#N/A', 'nan', '-')) AS tokens,
       (count(*) FILTER (WHERE val IS NULL)
        + count(*) FILTER (WHERE trim(val) IN ('', 'NA', 'N/A', 'null', 'None', '#N/A', 'nan', '-')))::DOUBLE
         / any_value(n.rows) AS blank_share
FROM v, n GROUP BY column_name
