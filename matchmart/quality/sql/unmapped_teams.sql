-- The team names of played matches that the crosswalk does not list exactly once with an id.
-- uses: schedule_rows
WITH named AS (
    SELECT team_name, count(*) AS matches
    FROM (SELECT unnest([home_name, away_name]) AS team_name FROM schedule_rows WHERE match_link IS NOT NULL)
    WHERE team_name IS NOT NULL GROUP BY ALL
)
SELECT n.team_name,
       CASE WHEN count(m.team_name) = 0 THEN 'unlisted' WHEN count(DISTINCT team_id) > 1 THEN 'conflict'
            WHEN bool_or(team_id IS NULL) THEN 'no_id' WHEN count(*) > 1 THEN 'repeated' END AS problem,
       matches, count(m.team_name) AS map_rows
FROM named n LEFT JOIN team_map m ON m.team_name = n.team_name
GROUP BY n.team_name, matches
HAVING problem IS NOT NULL
