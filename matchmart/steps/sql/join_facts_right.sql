-- Every scoring row beside its expected figures or nulls.
-- uses: player_history, player_match_xg
SELECT player_id, gw, team_id, opponent_id, pos, played, xg, npxg, xa, xcs,
       h.* EXCLUDE (player_id, gw, team_id, opponent_id)
FROM player_history h LEFT JOIN player_match_xg USING (player_id, gw, team_id, opponent_id)
