-- Detail-page link of every stored record.
SELECT record_id, 'https://compras-portal.example/ficha?idlicitacion=' || id AS link FROM tender_store
