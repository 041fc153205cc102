-- Each player's season sums and rates.
-- uses: distinct_facts
SELECT * EXCLUDE (goals_over_xg, assists_over_xa),
       CASE WHEN minutes > 0 THEN 90 * points / minutes END AS points_per_90,
       CASE WHEN minutes > 0 THEN 90 * (xg + xa) / minutes END AS xgi_per_90, goals_over_xg, assists_over_xa
FROM (
    SELECT player_id, last(team_id ORDER BY kickoff_time, fixture_id) AS team_id,
           count(*) FILTER (minutes > 0) AS appearances, sum(coalesce(minutes, 0))::BIGINT AS minutes,
           sum(coalesce(points, 0))::BIGINT AS points, sum(coalesce(goals_scored, 0))::BIGINT AS goals,
           sum(coalesce(assists, 0))::BIGINT AS assists, sum(coalesce(xg, 0)) AS xg, sum(coalesce(npxg, 0)) AS npxg,
           sum(coalesce(xa, 0)) AS xa, round(sum(goals_scored - xg), 6) AS goals_over_xg,
           round(sum(assists - xa), 6) AS assists_over_xa
    FROM distinct_facts GROUP BY player_id
)
