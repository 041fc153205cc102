-- Played matches with both teams' ids, their goals, and where on which page they stand.
-- uses: schedule_rows, good_responses
WITH scored AS (
    SELECT *, try_cast(regexp_extract(score, '^ *(\d+) *[-–] *(\d+) *$', 1) AS INTEGER) AS scored,
              try_cast(regexp_extract(score, '^ *(\d+) *[-–] *(\d+) *$', 2) AS INTEGER) AS conceded
    FROM schedule_rows WHERE match_link IS NOT NULL
)
SELECT url, seq, competition, gw AS site_gw, match_date, h.team_id AS home_id, a.team_id AS away_id,
       CASE WHEN conceded IS NOT NULL THEN scored END AS home_goals,
       CASE WHEN scored IS NOT NULL THEN conceded END AS away_goals, home_xg, away_xg, match_link
FROM scored
JOIN team_map h ON h.team_name = home_name
JOIN team_map a ON a.team_name = away_name
JOIN (SELECT url, fetch_id FROM good_responses WHERE source_table = 'schedule_pages' AND is_current) USING (url)
JOIN (SELECT DISTINCT fetch_id, competition FROM schedule_pages) USING (fetch_id)
