-- The five largest gains and losses of owners per competition and gameweek.
WITH weekly AS (
    SELECT competition, player_id, gw, last(selected ORDER BY kickoff_time, fixture_id) AS selected
    FROM player_archive WHERE selected IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT *, lag(gw) OVER season AS previous_gw, selected::BIGINT - lag(selected) OVER season AS owner_change
    FROM weekly WINDOW season AS (PARTITION BY competition, player_id ORDER BY gw)
)
SELECT competition, gw, if(owner_change > 0, 'in', 'out') AS direction,
       (row_number() OVER (PARTITION BY competition, gw, owner_change > 0
                           ORDER BY abs(owner_change) DESC, player_id))::INTEGER AS place,
       player_id, previous_gw, selected, owner_change
FROM moves WHERE owner_change <> 0
QUALIFY place <= 5
