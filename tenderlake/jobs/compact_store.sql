-- The compacted store: oldest whole record per id.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq, record_id) AS rn FROM tender_store) WHERE rn = 1
