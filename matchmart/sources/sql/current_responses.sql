-- Per url, the response that jobs read and the numbers of requests and failures.
-- uses: saved_responses, good_responses
SELECT source_table, url, fetch_id, fetched_at, strlen(body) AS body_bytes, fetches, failures
FROM (
    SELECT source_table, url, count(*) AS fetches, count(*) FILTER (NOT good) AS failures
    FROM saved_responses GROUP BY ALL
)
LEFT JOIN (SELECT * FROM good_responses WHERE is_current) USING (source_table, url)
