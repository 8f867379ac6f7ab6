-- One row per stored product element.
SELECT record_id, id, CAST(u.pos AS INTEGER) AS pos, u.p."desc" AS "desc", u.p.qty AS qty, u.p.unit AS unit
FROM tender_store, LATERAL (SELECT unnest(products) AS p, generate_subscripts(products, 1) AS pos) u
