-- All schedule rows with both teams' ids.
-- uses: schedule_rows
SELECT s.* EXCLUDE (url, seq), h.team_id AS home_id, h.team_code AS home_code,
       a.team_id AS away_id, a.team_code AS away_code
FROM schedule_rows s JOIN team_map h ON h.team_name = home_name JOIN team_map a ON a.team_name = away_name
