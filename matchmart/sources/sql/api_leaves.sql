-- Every leaf of every good API response that is a JSON object, current or not.
-- uses: api_documents
WITH RECURSIVE nodes AS (
    SELECT source_table, url, fetch_id, fetched_at, is_current, '' AS path, '' AS field, document::JSON AS node
    FROM api_documents WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT source_table, url, fetch_id, fetched_at, is_current, path || step, field || if(in_array, '/*', step), member
    FROM (SELECT * EXCLUDE (node), json_type(node) = 'ARRAY' AS in_array,
                 '/' || replace(replace(unnest(if(in_array, range(json_array_length(node)::BIGINT)::VARCHAR[],
                                                  json_keys(node))), '~', '~0'), '/', '~1') AS step,
                 unnest(if(in_array, json_extract(node, '$[*]'), json_extract(node, '$.*'))) AS member
          FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT'))
)
SELECT *, CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
               WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
               ELSE lower(coalesce(json_type(node), 'NULL')) END AS kind
FROM nodes WHERE path != '' AND (kind NOT IN ('array', 'object') OR node::VARCHAR IN ('[]', '{}'))
