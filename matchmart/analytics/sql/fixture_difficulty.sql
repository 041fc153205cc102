-- Each team's next five fixtures with the opponent's averages.
-- uses: team_statistics
WITH sides AS (
    SELECT match_date, unnest([home_id, away_id]) AS team_id, unnest([away_id, home_id]) AS opponent_id,
           unnest([true, false]) AS at_home
    FROM (SELECT DISTINCT match_date, home_id, away_id FROM fixture_list
          WHERE match_date > DATE '2022-09-25' AND home_id IS NOT NULL AND away_id IS NOT NULL)
)
SELECT team_id,
       (row_number() OVER (PARTITION BY team_id ORDER BY match_date, opponent_id, at_home DESC))::INTEGER AS next_no,
       match_date, opponent_id, at_home, opponent_xgf, opponent_xga, exp(-opponent_xgf) AS xcs
FROM sides
LEFT JOIN (SELECT team_id AS rated_id, avg(xgf) AS opponent_xgf, avg(xga) AS opponent_xga
           FROM team_statistics GROUP BY ALL) ON rated_id = opponent_id
QUALIFY next_no <= 5
