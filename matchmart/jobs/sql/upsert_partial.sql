-- The stored columns after the staged rows.
-- uses: upserted_batches
SELECT * EXCLUDE (row_id) FROM upserted_batches
