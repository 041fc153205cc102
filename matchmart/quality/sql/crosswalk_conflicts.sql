-- The player keys that are not listed exactly once with an id.
SELECT name_key,
       CASE WHEN count(DISTINCT player_id) > 1 THEN 'conflict' WHEN bool_or(player_id IS NULL) THEN 'no_id'
            WHEN count(*) > 1 THEN 'repeated' END AS problem,
       count(*) AS map_rows, list_sort(list_distinct(list(player_id))) AS player_ids
FROM player_map
WHERE name_key IS NOT NULL
GROUP BY name_key
HAVING problem IS NOT NULL
