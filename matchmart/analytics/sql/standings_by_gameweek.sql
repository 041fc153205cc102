-- Each league's table after each gameweek.
-- uses: team_matches
WITH used AS (
    SELECT * FROM team_matches WHERE earned IS NOT NULL AND gw IS NOT NULL
), totals AS (
    SELECT league_id, week AS gw, team_id, count(*) FILTER (used.gw <= week) AS played,
           sum(if(used.gw <= week, earned, 0))::BIGINT AS points,
           sum(if(used.gw <= week, gf, 0))::BIGINT AS gf, sum(if(used.gw <= week, ga, 0))::BIGINT AS ga
    FROM used JOIN (SELECT DISTINCT league_id, gw AS week FROM used) USING (league_id)
    GROUP BY league_id, week, team_id
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY league_id, gw
                                  ORDER BY points DESC, gf - ga DESC, gf DESC, team_id))::INTEGER AS place
    FROM totals
)
SELECT *, lag(place) OVER (PARTITION BY league_id, team_id ORDER BY gw) - place AS climbed FROM placed
