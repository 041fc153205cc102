-- The stored columns of the listed players.
-- uses: snapshot_entries
SELECT code, id, element_type, team, team_code, now_cost, web_name, selected_by_percent
FROM snapshot_entries WHERE is_current AND array_name = 'elements'
