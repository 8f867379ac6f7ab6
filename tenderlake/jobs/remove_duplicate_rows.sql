-- Removals per id group.
SELECT id, count(*) - 1 AS removed FROM tender_store GROUP BY id HAVING count(*) > 1
