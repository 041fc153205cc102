-- The star schema as one row per player.
-- uses: player_info, team_info, player_statistics
WITH per_fixture AS (
    SELECT player_id, max(COLUMNS(['minutes', 'points', 'goals_scored', 'assists', 'xg', 'xa', 'xcs', 'played']))
    FROM player_statistics GROUP BY player_id, fixture_id
), seasons AS (
    SELECT player_id, count(*) AS fixtures, sum(minutes)::BIGINT AS minutes, sum(points)::BIGINT AS points,
           sum(goals_scored)::BIGINT AS goals, sum(assists)::BIGINT AS assists, sum(xg) AS xg, sum(xa) AS xa,
           sum(xcs) AS xcs, (sum(minutes) FILTER (played = 0))::BIGINT AS unmatched_minutes
    FROM per_fixture GROUP BY player_id
)
SELECT player_id, player_name, position_code, price,
       (SELECT min(team_name) FROM team_info t WHERE t.team_id = p.team_id) AS team_name,
       coalesce(fixtures, 0) AS fixtures, coalesce(minutes, 0) AS minutes, coalesce(points, 0) AS points,
       coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists, coalesce(xg, 0) AS xg, coalesce(xa, 0) AS xa,
       coalesce(xcs, 0) AS xcs, coalesce(unmatched_minutes, 0) AS unmatched_minutes
FROM player_info p LEFT JOIN seasons USING (player_id)
