-- Each price that differs from the player's previous one.
-- uses: snapshot_entries
SELECT id AS player_id, fetch_id, fetched_at AS changed_at,
       lag(new_price) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id) AS old_price, new_price
FROM (
    SELECT id, fetch_id, fetched_at, arg_max(now_cost, entry_no) AS new_price
    FROM snapshot_entries WHERE array_name = 'elements' AND id IS NOT NULL AND now_cost IS NOT NULL GROUP BY ALL
)
QUALIFY old_price <> new_price
