-- The gameweeks in which a team does not have exactly one fixture.
WITH listed AS (
    SELECT DISTINCT league_id, gw, home_id, away_id FROM fixture_list
    WHERE league_id IS NOT NULL AND gw IS NOT NULL AND home_id IS NOT NULL AND away_id IS NOT NULL
), weeks AS (
    SELECT *
    FROM (SELECT DISTINCT league_id, unnest([home_id, away_id]) AS team_id FROM listed)
    JOIN (SELECT DISTINCT league_id, gw FROM listed) USING (league_id)
)
SELECT w.league_id, team_id, w.gw, count(home_id)::INTEGER AS fixtures, if(fixtures = 0, 'blank', 'double') AS kind,
       if(fixtures = 0, [], list_sort(list(if(home_id = team_id, away_id, home_id)))) AS opponent_ids
FROM weeks w LEFT JOIN listed f ON f.league_id = w.league_id AND f.gw = w.gw AND team_id IN (home_id, away_id)
GROUP BY w.league_id, team_id, w.gw
HAVING fixtures <> 1
