-- Team totals per week from Friday to Thursday.
-- uses: distinct_facts
SELECT team_id, date_trunc('week', kickoff_time::DATE + 3)::DATE - 3 AS week_start,
       count(*) FILTER (minutes > 0) AS appearances, sum(coalesce(points, 0))::BIGINT AS points,
       sum(coalesce(goals_scored, 0))::BIGINT AS goals, sum(coalesce(assists, 0))::BIGINT AS assists,
       sum(coalesce(xg, 0)) AS xg, sum(coalesce(xa, 0)) AS xa
FROM distinct_facts
GROUP BY team_id, week_start
