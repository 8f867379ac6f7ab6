-- Product-unit pairs with quantity totals.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
), p AS (SELECT unnest(products) AS e FROM current)
SELECT e."desc" AS "desc", e.unit AS unit, count(*) AS lines, count(e.qty) AS qty_known, sum(e.qty) AS qty_sum FROM p GROUP BY 1, 2
