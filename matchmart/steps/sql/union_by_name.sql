-- Stored and staged appearances together.
SELECT 'appearance_store' AS source_table, * FROM appearance_store
UNION ALL BY NAME
SELECT 'appearance_batches' AS source_table, * FROM appearance_batches
