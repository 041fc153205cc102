-- The CSV records of the three dimensions.
-- uses: snapshot_dimensions
WITH records AS (
    SELECT 'elements' AS table_name,
           [code, id, element_type, team, team_code, now_cost]::VARCHAR[] || [web_name, selected_by_percent] AS fields
    FROM snapshot_dimensions WHERE source_table = 'players'
    UNION ALL
    SELECT 'teams', [code::VARCHAR, id::VARCHAR, name, short_name]
                    || [played, win, draw, loss, position, points]::VARCHAR[]
    FROM snapshot_dimensions WHERE source_table = 'teams'
    UNION ALL
    SELECT 'positions', [id::VARCHAR, singular_name, singular_name_short, plural_name]
    FROM snapshot_dimensions WHERE source_table = 'element_types'
)
SELECT table_name, array_to_string(list_transform(fields, lambda field:
           CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
                ELSE coalesce(field, '') END), ',') AS csv_line
FROM records
