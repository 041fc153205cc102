-- The players of the teams in the match reports.
-- uses: player_info, player_match_xg
SELECT * FROM player_info WHERE team_id IN (SELECT team_id FROM player_match_xg)
