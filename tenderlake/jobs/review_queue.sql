-- Unreviewed tenders closing in the week from 2026-03-01.
WITH current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn
        FROM tender_store WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT id, organism, closeDate, budget, currency, link FROM current
WHERE NOT selected AND NOT filtered_out AND closeDate >= TIMESTAMP '2026-03-01' AND closeDate < TIMESTAMP '2026-03-08'
