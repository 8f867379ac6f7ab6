-- Reviewer fields at their ingest defaults.
SELECT record_id, '' AS control_lic_obs, false AS selected FROM tender_store
