-- The team dimension.
-- uses: snapshot_entries
SELECT code AS team_code, id AS team_id, name AS team_name, short_name AS team_name_short
FROM snapshot_entries WHERE is_current AND array_name = 'teams'
