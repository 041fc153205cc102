-- The player facts under every combination of filters.
-- uses: distinct_facts
SELECT grouping(competition, gw, position_code, was_home)::INTEGER AS rolled_up,
       competition, gw, position_code, was_home,
       count(*) FILTER (minutes > 0) AS appearances, count(DISTINCT player_id) FILTER (minutes > 0) AS players,
       sum(coalesce(minutes, 0))::BIGINT AS minutes, sum(coalesce(points, 0))::BIGINT AS points,
       sum(coalesce(goals_scored, 0))::BIGINT AS goals, sum(coalesce(xg, 0)) AS xg
FROM distinct_facts
GROUP BY CUBE (competition, gw, position_code, was_home)
HAVING count(*) > 0
