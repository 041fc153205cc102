-- Each good API response as JSON, with whether it has the arrays that jobs need.
-- uses: good_responses
SELECT source_table, url, fetch_id, fetched_at, is_current, document,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN if(source_table = 'player_docs',
                    json_type(document, '$.history') = 'ARRAY',
                    json_type(document, ['$.elements', '$.teams', '$.element_types']) = ['ARRAY', 'ARRAY', 'ARRAY'])
            THEN 'ok' ELSE 'missing_array' END AS verdict
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM good_responses
      WHERE source_table IN ('snapshot_docs', 'player_docs'))
