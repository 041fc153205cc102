-- Every scoring row beside its expected figures.
-- uses: player_history, player_match_xg
SELECT player_id, gw, team_id, opponent_id, pos, coalesce(played, 0) AS played, coalesce(xg, 0) AS xg,
       coalesce(npxg, 0) AS npxg, coalesce(xa, 0) AS xa, coalesce(xcs, 0) AS xcs,
       h.* EXCLUDE (player_id, gw, team_id, opponent_id)
FROM player_history h LEFT JOIN player_match_xg USING (player_id, gw, team_id, opponent_id)
