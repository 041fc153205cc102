-- The keys of the dashboard model that are incomplete, repeated or point to nothing.
-- uses: player_info, team_info, team_statistics, player_statistics
WITH keys AS (
    SELECT table_name, player_id, team_id, gw, opponent_id, has_null, count(*) AS row_count
    FROM (
        SELECT 'player_info' AS table_name, player_id, player_id IS NULL AS has_null FROM player_info
        UNION ALL BY NAME
        SELECT 'team_info' AS table_name, team_id, team_id IS NULL AS has_null FROM team_info
        UNION ALL BY NAME
        SELECT 'team_statistics' AS table_name, team_id, gw, opponent_id,
               team_id IS NULL OR gw IS NULL OR opponent_id IS NULL AS has_null
        FROM team_statistics
        UNION ALL BY NAME
        SELECT 'player_statistics' AS table_name, player_id, team_id, gw, opponent_id,
               player_id IS NULL OR team_id IS NULL OR gw IS NULL OR opponent_id IS NULL AS has_null
        FROM player_statistics
    )
    GROUP BY ALL
), facts AS (
    SELECT * FROM keys WHERE table_name LIKE '%statistics' AND NOT has_null
), problems AS (
    SELECT 'null_key' AS problem, * FROM keys WHERE has_null
    UNION ALL SELECT 'repeated_key', * FROM keys WHERE row_count > 1
    UNION ALL SELECT 'unknown_team', f.* FROM facts f ANTI JOIN team_info USING (team_id)
    UNION ALL SELECT 'unknown_opponent', f.* FROM facts f ANTI JOIN team_info t ON t.team_id = f.opponent_id
    UNION ALL SELECT 'unknown_player', f.* FROM facts f ANTI JOIN player_info USING (player_id)
        WHERE table_name = 'player_statistics'
    UNION ALL SELECT 'no_team_fact', f.* FROM facts f ANTI JOIN team_statistics USING (team_id, gw, opponent_id)
        WHERE table_name = 'player_statistics'
)
SELECT table_name, problem, player_id, team_id, gw, opponent_id, row_count FROM problems
