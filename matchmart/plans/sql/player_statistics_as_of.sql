-- Every scoring row, under its player's team at kickoff, beside its expected figures.
-- uses: squad_scoring, player_dimension_history, player_match_xg
WITH dated AS (
    SELECT s.* EXCLUDE (kickoff_time, team_id), coalesce(v.team_id, s.team_id) AS team_id
    FROM squad_scoring s
    LEFT JOIN player_dimension_history v
        ON v.player_id = s.player_id AND valid_from <= kickoff_time AND kickoff_time < coalesce(valid_to, 'infinity')
)
SELECT player_id, gw, team_id, opponent_id, pos, coalesce(played, 0) AS played, coalesce(xg, 0) AS xg,
       coalesce(npxg, 0) AS npxg, coalesce(xa, 0) AS xa, coalesce(xcs, 0) AS xcs,
       h.* EXCLUDE (player_id, gw, team_id, opponent_id)
FROM dated h LEFT JOIN player_match_xg USING (player_id, gw, team_id, opponent_id)
