-- The points scored against each team per match, by position.
-- uses: distinct_facts
SELECT league_id, opponent_id AS team_id, count(DISTINCT fixture_id) AS matches,
       coalesce(sum(points) FILTER (position_code = 'GKP'), 0) / matches AS gkp_points,
       coalesce(sum(points) FILTER (position_code = 'DEF'), 0) / matches AS def_points,
       coalesce(sum(points) FILTER (position_code = 'MID'), 0) / matches AS mid_points,
       coalesce(sum(points) FILTER (position_code = 'FWD'), 0) / matches AS fwd_points,
       coalesce(sum(points) FILTER (coalesce(position_code, '') NOT IN ('GKP', 'DEF', 'MID', 'FWD')), 0) / matches
           AS other_points
FROM distinct_facts
GROUP BY league_id, opponent_id
