-- Players, teams and positions of the current snapshots, stacked.
-- uses: snapshot_entries
SELECT 'players' AS source_table, code, id, element_type, team, team_code, now_cost, web_name, selected_by_percent
FROM snapshot_entries WHERE is_current AND array_name = 'elements'
UNION ALL BY NAME
SELECT 'teams' AS source_table, code, id, name, short_name, played, win, draw, loss, position, points
FROM snapshot_entries WHERE is_current AND array_name = 'teams'
UNION ALL BY NAME
SELECT DISTINCT 'element_types' AS source_table, id, singular_name, singular_name_short, plural_name
FROM snapshot_entries WHERE is_current AND array_name = 'element_types'
