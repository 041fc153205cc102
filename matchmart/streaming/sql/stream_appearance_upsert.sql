-- The store after all staged rows, with each key's last row id.
-- uses: upserted_batches
SELECT * RENAME (row_id AS last_row_id) FROM upserted_batches
