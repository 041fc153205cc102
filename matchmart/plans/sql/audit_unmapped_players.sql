-- The appearances without a player id.
-- uses: player_match_xg
SELECT * FROM player_match_xg WHERE player_id IS NULL
