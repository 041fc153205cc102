-- The teams in the match reports.
-- uses: player_match_xg
SELECT DISTINCT team_id FROM player_match_xg
