-- Each side's expected goals in the schedule beside its players' sum.
-- uses: schedule_rows, report_player_rows
SELECT s.url, seq, s.side, team_xg, count(r.url) AS players, sum(mins)::BIGINT AS player_minutes, sum(xg) AS player_xg,
       round(sum(xg) - team_xg, 6) AS gap
FROM (SELECT *, unnest(['home', 'away']) AS side, unnest([home_xg, away_xg]) AS team_xg FROM schedule_rows) s
LEFT JOIN report_player_rows r ON r.url = 'https://reports.example' || match_link AND r.side = s.side
WHERE match_link IS NOT NULL
GROUP BY s.url, seq, s.side, team_xg
