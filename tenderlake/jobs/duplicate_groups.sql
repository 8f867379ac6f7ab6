-- Ids stored more than once with record ids oldest first.
SELECT id, list(record_id ORDER BY ingest_seq, record_id) AS record_ids, count(*) AS n FROM tender_store GROUP BY id HAVING count(*) > 1
