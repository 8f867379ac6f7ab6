-- Per ingest batch: records, null-id records, ids new to the store and ids stored before.
WITH f AS (SELECT id, min(ingest_seq) AS first_seq FROM tender_store WHERE id IS NOT NULL GROUP BY id),
p AS (SELECT DISTINCT id, ingest_seq FROM tender_store WHERE id IS NOT NULL)
SELECT b.ingest_seq, b.records, b.null_ids,
       coalesce(n.new_ids, 0) AS new_ids, coalesce(n.repeat_ids, 0) AS repeat_ids
FROM (SELECT ingest_seq, count(*) AS records, count(*) FILTER (WHERE id IS NULL) AS null_ids FROM tender_store GROUP BY 1) b
LEFT JOIN (SELECT p.ingest_seq, count(*) FILTER (WHERE p.ingest_seq = f.first_seq) AS new_ids,
                  count(*) FILTER (WHERE p.ingest_seq > f.first_seq) AS repeat_ids
           FROM p JOIN f USING (id) GROUP BY 1) n USING (ingest_seq)
