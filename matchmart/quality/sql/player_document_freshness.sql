-- When each listed player's document was fetched, and on how many days their team has played since.
-- uses: project_columns, match_list, current_responses
WITH listed AS (
    SELECT DISTINCT id AS player_id, team AS team_id, 'https://game.example/api/element-summary/' || id || '/' AS url
    FROM project_columns
), aged AS (
    SELECT player_id, team_id, url, fetched_at, fetches, max(match_date) AS last_match_date,
           CASE WHEN fetched_at IS NOT NULL AND count(played) > 0
                THEN (count(DISTINCT match_date) FILTER (match_date > fetched_at::DATE))::INTEGER
           END AS missed_match_days
    FROM listed
    LEFT JOIN (SELECT * FROM current_responses WHERE source_table = 'player_docs') USING (url)
    LEFT JOIN (SELECT unnest([home_id, away_id]) AS team_id, match_date, 1 AS played FROM match_list) USING (team_id)
    GROUP BY player_id, team_id, url, fetched_at, fetches
)
SELECT * EXCLUDE (fetches),
       CASE WHEN player_id IS NULL THEN 'no_id' WHEN fetches IS NULL THEN 'never_fetched'
            WHEN fetched_at IS NULL THEN 'always_failed' WHEN missed_match_days IS NULL THEN 'no_matches'
            WHEN missed_match_days > 0 THEN 'stale' ELSE 'fresh' END AS status
FROM aged
