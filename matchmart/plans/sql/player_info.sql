-- The player dimension.
-- uses: snapshot_entries
SELECT p.code AS player_code, p.id AS player_id, p.now_cost AS price, p.web_name AS player_name,
       CASE WHEN isfinite(try_cast(p.selected_by_percent AS DOUBLE))
            THEN try_cast(p.selected_by_percent AS DOUBLE) END AS selected_by_percent,
       p.team AS team_id, p.team_code, t.singular_name_short AS position_code, t.singular_name AS position_name
FROM snapshot_entries p JOIN snapshot_entries t ON t.fetch_id = p.fetch_id AND t.id = p.element_type
WHERE p.is_current AND p.array_name = 'elements' AND t.array_name = 'element_types'
