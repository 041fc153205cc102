-- The markup of each table of each good HTML response, outside comments and scripts.
-- uses: good_responses
SELECT source_table, fetch_id, (generate_subscripts(markups, 1) - 1)::INTEGER AS table_no, unnest(markups) AS markup
FROM (
    SELECT source_table, fetch_id,
           regexp_extract_all(regexp_replace(body, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
                              '(?is)<table\b.*?</table>') AS markups
    FROM good_responses
    WHERE source_table IN ('schedule_pages', 'report_pages')
)
