-- uses: api_leaves
SELECT source_table, url, path, kind,
       if(kind = 'string', node ->> '$', NULL) AS text_value,
       if(kind = 'number' AND isfinite(try_cast(node AS DOUBLE)), try_cast(node AS DOUBLE), NULL) AS number_value,
       if(kind = 'boolean', node::VARCHAR = 'true', NULL) AS boolean_value
FROM api_leaves WHERE is_current
