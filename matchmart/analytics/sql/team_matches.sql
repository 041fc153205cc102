-- Each archived match from both sides.
SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 WHEN gf < ga THEN 0 END AS earned
FROM (
    SELECT fixture_id, league_id, competition, gw, match_date, unnest(['home', 'away']) AS side,
           unnest([home_id, away_id]) AS team_id, unnest([home_goals, away_goals]) AS gf,
           unnest([away_goals, home_goals]) AS ga, unnest([home_xg, away_xg]) AS xgf, unnest([away_xg, home_xg]) AS xga
    FROM match_archive
)
