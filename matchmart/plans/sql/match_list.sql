-- Played matches with both teams' ids.
-- uses: schedule_rows
SELECT gw, match_date, home_name, home_xg, score, away_xg, away_name, match_link,
       h.team_id AS home_id, h.team_code AS home_code, a.team_id AS away_id, a.team_code AS away_code
FROM schedule_rows JOIN team_map h ON h.team_name = home_name JOIN team_map a ON a.team_name = away_name
WHERE match_link IS NOT NULL
