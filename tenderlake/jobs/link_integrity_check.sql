-- Stored links that do not end with '=' and the record's id.
SELECT record_id, id, link FROM tender_store WHERE id IS NULL OR link IS NULL OR NOT suffix(link, '=' || id)
