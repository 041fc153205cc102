-- The needed urls without a good response.
-- uses: resource_url, saved_responses
SELECT kind, url, count(fetch_id) AS attempts, last(status ORDER BY fetched_at, fetch_id) AS last_status
FROM (SELECT *, if(kind = 'report', 'report_pages', 'player_docs') AS source_table FROM resource_url)
LEFT JOIN saved_responses USING (source_table, url)
GROUP BY kind, url
HAVING count(*) FILTER (good) = 0
