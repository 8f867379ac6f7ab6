-- Same-buyer pairs of current tenders whose sets of non-empty product descriptions (3 or more)
-- have Jaccard similarity of 0.8 or more, by comparing every pair of a buyer's tenders.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
), sets AS (
    SELECT id, organism,
           list_distinct(list_filter(list_transform(products, lambda x: x."desc"), lambda d: d IS NOT NULL AND d <> '')) AS items
    FROM current
), s AS (SELECT * FROM sets WHERE len(items) >= 3),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b,
           len(list_intersect(a.items, b.items))::DOUBLE / len(list_distinct(list_concat(a.items, b.items))) AS jaccard
    FROM s a JOIN s b ON a.organism = b.organism AND a.id < b.id
)
SELECT id_a, id_b, jaccard FROM pairs WHERE jaccard >= 0.8
