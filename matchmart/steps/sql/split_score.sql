-- Score texts and their goals.
-- uses: schedule_rows
SELECT url, seq, score, try_cast(regexp_extract(score, '^(\d+) *[-–] *(\d+)$', 1) AS INTEGER) AS home_goals,
       try_cast(regexp_extract(score, '^(\d+) *[-–] *(\d+)$', 2) AS INTEGER) AS away_goals
FROM schedule_rows WHERE match_link IS NOT NULL
