-- The entries of the current snapshots, each with its own array's fields.
-- uses: snapshot_entries
SELECT array_name, url, entry_no, code, id, element_type, team, team_code, now_cost, web_name, selected_by_percent,
       first_name, second_name
FROM snapshot_entries WHERE is_current AND array_name = 'elements'
UNION ALL BY NAME
SELECT array_name, url, entry_no, code, id, name, short_name, played, win, draw, loss, position, points
FROM snapshot_entries WHERE is_current AND array_name = 'teams'
UNION ALL BY NAME
SELECT array_name, url, entry_no, id, singular_name, singular_name_short, plural_name
FROM snapshot_entries WHERE is_current AND array_name = 'element_types'
