-- The ids of each reported name and team.
-- uses: player_name_key
SELECT player, team_id, lines, player_id FROM player_name_key LEFT JOIN player_map USING (name_key)
