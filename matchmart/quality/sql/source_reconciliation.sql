-- The keys on which the two fact tables disagree.
-- uses: appearance_log, player_gameweeks
WITH report AS (
    SELECT appearance_key, max(mins) AS report_minutes, max(gls) AS report_goals, max(ast) AS report_assists
    FROM appearance_log WHERE appearance_key IS NOT NULL GROUP BY ALL
), api AS (
    SELECT player_fixture_id, max(minutes) AS api_minutes, max(goals_scored) AS api_goals, max(assists) AS api_assists
    FROM player_gameweeks WHERE player_fixture_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(report.appearance_key, player_fixture_id) AS appearance_key,
       CASE WHEN player_fixture_id IS NULL THEN 'report_only'
            WHEN report.appearance_key IS NULL THEN if(api_minutes > 0, 'api_only', NULL)
            WHEN report_minutes IS DISTINCT FROM api_minutes OR report_goals IS DISTINCT FROM api_goals
                 OR report_assists IS DISTINCT FROM api_assists THEN 'differs' END AS finding,
       report_minutes, api_minutes, report_goals, api_goals, report_assists, api_assists
FROM report FULL JOIN api ON report.appearance_key = player_fixture_id
WHERE finding IS NOT NULL
