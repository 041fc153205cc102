-- The store after the season's appearances: four columns from each key's first row, the rest from its last.
-- uses: ordered_appearances
SELECT * EXCLUDE (turn) REPLACE (
    first_value(player_id) OVER history AS player_id, first_value(opponent_id) OVER history AS opponent_id,
    first_value(gw) OVER history AS gw, first_value(player) OVER history AS player)
FROM (SELECT *, 0 AS turn FROM appearance_store UNION ALL BY NAME SELECT * FROM ordered_appearances)
WHERE appearance_key IS NOT NULL
WINDOW history AS (PARTITION BY appearance_key ORDER BY turn)
QUALIFY lead(turn) OVER history IS NULL
