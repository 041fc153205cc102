-- Whether each good HTML response has the tables and columns that jobs need.
-- uses: good_responses, page_tables, page_headings
SELECT source_table, url, fetch_id, fetched_at, is_current,
       CASE WHEN coalesce(table_count, 0) < if(source_table = 'schedule_pages', 1, 11) THEN 'missing_table'
            WHEN coalesce(fitting, 0) < if(source_table = 'schedule_pages', 1, 2) THEN 'missing_column'
            ELSE 'ok' END AS verdict
FROM good_responses
LEFT JOIN (SELECT source_table, fetch_id, count(*) AS table_count FROM page_tables GROUP BY ALL)
    USING (source_table, fetch_id)
LEFT JOIN (
    SELECT source_table, fetch_id, count(*) AS fitting
    FROM page_headings
    WHERE list_has_all(header, if(source_table = 'schedule_pages',
                                  ['Wk', 'Date', 'Home', 'xG', 'Score', 'xG.1', 'Away'],
                                  ['Player', 'Pos', 'Min', 'Gls', 'Ast', 'xG', 'npxG', 'xA']))
    GROUP BY ALL
) USING (source_table, fetch_id)
WHERE source_table IN ('schedule_pages', 'report_pages')
