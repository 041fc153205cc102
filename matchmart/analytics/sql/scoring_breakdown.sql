-- Each player's points by their source.
-- uses: distinct_facts
SELECT *, points - from_minutes - from_goals - from_assists - from_clean_sheets - from_saves - from_bonus
          - from_conceding - from_mishaps AS unexplained
FROM (
    SELECT player_id, sum(points)::BIGINT AS points,
           count(*) FILTER (minutes > 0) + count(*) FILTER (minutes >= 60) AS from_minutes,
           sum(goals_scored * CASE WHEN defends THEN 6 WHEN position_code = 'MID' THEN 5 ELSE 4 END)::BIGINT
               AS from_goals,
           sum(3 * assists)::BIGINT AS from_assists,
           sum(clean_sheets * CASE WHEN defends THEN 4 WHEN position_code = 'MID' THEN 1 ELSE 0 END)::BIGINT
               AS from_clean_sheets,
           sum(floor(saves / 3) + 5 * penalties_saved)::BIGINT AS from_saves, sum(bonus)::BIGINT AS from_bonus,
           sum(if(defends, -floor(goals_conceded / 2), 0))::BIGINT AS from_conceding,
           -sum(yellow_cards + 3 * red_cards + 2 * own_goals + 2 * penalties_missed)::BIGINT AS from_mishaps
    FROM (
        SELECT player_id, position_code, position_code IN ('GKP', 'DEF') AS defends,
               coalesce(COLUMNS('^(minutes|points|.*goals.*|assists|clean_sheets|penalties.*|.*cards|saves|bonus)$'), 0)
        FROM distinct_facts
    )
    GROUP BY player_id
)
