-- Versions of each player's team, position and price.
-- uses: snapshot_entries
WITH starts AS (
    SELECT *
    FROM snapshot_entries
    WHERE array_name = 'elements' AND id IS NOT NULL
    WINDOW seen AS (PARTITION BY id ORDER BY fetched_at, fetch_id, entry_no)
    QUALIFY row_number() OVER seen = 1
         OR team IS DISTINCT FROM lag(team) OVER seen
         OR element_type IS DISTINCT FROM lag(element_type) OVER seen
         OR now_cost IS DISTINCT FROM lag(now_cost) OVER seen
)
SELECT id AS player_id, (row_number() OVER seen)::INTEGER AS version_no, team AS team_id, element_type,
       now_cost AS price, fetched_at AS valid_from, lead(fetched_at) OVER seen AS valid_to
FROM starts
WINDOW seen AS (PARTITION BY id ORDER BY fetched_at, fetch_id, entry_no)
