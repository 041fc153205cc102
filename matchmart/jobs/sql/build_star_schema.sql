-- The size of each published table. CSV writes null and empty text alike.
-- uses: team_statistics, audit_unmapped_players, player_info, team_info, player_history, player_statistics
WITH published AS (
    SELECT 'team_statistics' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields FROM team_statistics
    UNION ALL SELECT 'audit_unmapped_players', [UNPACK(COLUMNS(*)::VARCHAR)] FROM audit_unmapped_players
    UNION ALL SELECT 'player_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM player_info
    UNION ALL SELECT 'team_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM team_info
    UNION ALL SELECT 'player_history', [UNPACK(COLUMNS(*)::VARCHAR)] FROM player_history
    UNION ALL SELECT 'player_statistics', [UNPACK(COLUMNS(*)::VARCHAR)] FROM player_statistics
)
SELECT table_name, count(fields) AS row_count, column_count,
       coalesce(sum(len(list_filter(fields, lambda field: coalesce(field, '') = ''))), 0)::BIGINT AS empty_fields
FROM (VALUES ('team_statistics', 14), ('audit_unmapped_players', 11), ('player_info', 9), ('team_info', 4),
             ('player_history', 23), ('player_statistics', 29)) AS widths (table_name, column_count)
LEFT JOIN published USING (table_name)
GROUP BY table_name, column_count
