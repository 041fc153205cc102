-- The best valid eleven of each competition and gameweek.
-- uses: distinct_facts
WITH weekly AS (
    SELECT competition, gw, player_id, last(position_code ORDER BY kickoff_time, fixture_id) AS position_code,
           sum(coalesce(points, 0))::BIGINT AS points
    FROM distinct_facts GROUP BY competition, gw, player_id
), ranked AS (
    SELECT *, position_code
              || row_number() OVER (PARTITION BY competition, gw, position_code ORDER BY points DESC, player_id) AS slot
    FROM weekly
), eleven AS (
    SELECT * FROM ranked WHERE slot IN ('GKP1', 'DEF1', 'DEF2', 'DEF3', 'MID1', 'MID2', 'FWD1')
    UNION ALL
    SELECT * FROM ranked WHERE slot IN ('DEF4', 'DEF5', 'MID3', 'MID4', 'MID5', 'FWD2', 'FWD3')
    QUALIFY row_number() OVER (PARTITION BY competition, gw ORDER BY points DESC, player_id) <= 4
)
SELECT * EXCLUDE (slot), row_number() OVER (PARTITION BY competition, gw ORDER BY points DESC, player_id) = 1 AS captain
FROM eleven
