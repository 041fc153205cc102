-- The match list with report links paired by position.
-- uses: schedule_rows, html_link_extract
SELECT s.* EXCLUDE (url, seq, match_link), href AS match_link, h.team_id AS home_id, h.team_code AS home_code,
       a.team_id AS away_id, a.team_code AS away_code
FROM schedule_rows s JOIN html_link_extract l ON l.url = s.url AND report_no = seq
JOIN team_map h ON h.team_name = home_name JOIN team_map a ON a.team_name = away_name
