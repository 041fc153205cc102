-- The ids that chains of shared keys connect.
WITH RECURSIVE ties AS (
    SELECT DISTINCT name_key, player_id FROM player_map WHERE name_key IS NOT NULL AND player_id IS NOT NULL
), reached (player_id, other_id) AS (
    SELECT player_id, player_id FROM ties
    UNION
    SELECT r.player_id, b.player_id
    FROM reached r JOIN ties a ON a.player_id = r.other_id JOIN ties b ON b.name_key = a.name_key
), members AS (
    SELECT player_id, min(other_id) AS cluster_id FROM reached GROUP BY ALL
)
SELECT player_id, cluster_id, cluster_players, cluster_keys
FROM members
JOIN (SELECT cluster_id, count(DISTINCT player_id) AS cluster_players, count(DISTINCT name_key) AS cluster_keys
      FROM members JOIN ties USING (player_id) GROUP BY ALL) USING (cluster_id)
