-- The size of each replaced table.
-- uses: snapshot_dimensions, player_gameweeks
WITH published AS (
    SELECT source_table AS table_name, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) - 1 AS filled FROM snapshot_dimensions
    UNION ALL SELECT 'player_gw', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) FROM player_gameweeks
)
SELECT table_name, count(filled) AS row_count, column_count,
       coalesce(sum(column_count - filled), 0)::BIGINT AS null_cells
FROM (VALUES ('players', 8), ('teams', 10), ('element_types', 4), ('player_gw', 20))
    AS widths (table_name, column_count)
LEFT JOIN published USING (table_name)
GROUP BY table_name, column_count
