-- Each played match from both sides.
-- uses: match_list
WITH scored AS (
    SELECT *, try_cast(regexp_extract(score, '^(\d+) *[-–] *(\d+)$', 1) AS INTEGER) AS home_goals,
           try_cast(regexp_extract(score, '^(\d+) *[-–] *(\d+)$', 2) AS INTEGER) AS away_goals
    FROM match_list
)
SELECT gw, match_date, 'home' AS home_away, home_name AS team_name, home_id AS team_id, home_code AS team_code,
       away_name AS opponent_name, away_id AS opponent_id, away_code AS opponent_code,
       home_xg AS xgf, away_xg AS xga, home_goals AS gf, away_goals AS ga, exp(-away_xg) AS xcs
FROM scored
UNION ALL
SELECT gw, match_date, 'away', away_name, away_id, away_code, home_name, home_id, home_code,
       away_xg, home_xg, away_goals, home_goals, exp(-home_xg)
FROM scored
