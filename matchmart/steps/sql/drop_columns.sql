-- The appearances without their names.
-- uses: player_match_xg
SELECT * EXCLUDE (player) FROM player_match_xg
