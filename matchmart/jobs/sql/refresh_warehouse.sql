-- The rows offered to, rejected by and held in each table.
-- uses: appearance_log, load_appearances, replace_api_tables
SELECT 'appearances' AS table_name, 'upsert' AS write_mode, count(*) AS rows_in,
       count(*) - count(appearance_key) AS rows_rejected, (SELECT count(*) FROM load_appearances) AS row_count
FROM appearance_log
UNION ALL
SELECT table_name, 'replace', row_count, 0, row_count FROM replace_api_tables
