-- The store after the staged rows: four columns from each key's first row, the rest from its last.
SELECT * EXCLUDE (batch_id) REPLACE (
    first_value(player_id) OVER history AS player_id, first_value(opponent_id) OVER history AS opponent_id,
    first_value(gw) OVER history AS gw, first_value(player) OVER history AS player)
FROM (SELECT * FROM appearance_store UNION ALL BY NAME SELECT * FROM appearance_batches)
WHERE appearance_key IS NOT NULL
WINDOW history AS (PARTITION BY appearance_key ORDER BY row_id NULLS FIRST)
QUALIFY lead(row_id) OVER history IS NULL
