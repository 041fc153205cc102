-- Every request of the four logs, once.
SELECT DISTINCT *, coalesce(status = 200 AND body IS NOT NULL, false) AS good
FROM (
    SELECT 'schedule_pages' AS source_table, * FROM schedule_pages
    UNION ALL BY NAME SELECT 'report_pages' AS source_table, * FROM report_pages
    UNION ALL BY NAME SELECT 'snapshot_docs' AS source_table, * FROM snapshot_docs
    UNION ALL BY NAME SELECT 'player_docs' AS source_table, * FROM player_docs
)
