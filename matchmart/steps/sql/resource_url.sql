-- The urls that jobs need.
-- uses: schedule_rows, snapshot_dimensions
SELECT * FROM (
    SELECT 'report' AS kind, 'https://reports.example' || match_link AS url FROM schedule_rows
    UNION SELECT 'report', 'https://reports.example/en/matches/' || url_code FROM fixture_list
    UNION SELECT 'player', 'https://game.example/api/element-summary/' || id || '/'
    FROM snapshot_dimensions WHERE source_table = 'players'
)
WHERE url IS NOT NULL
