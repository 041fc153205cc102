-- The responses that brought a body, with the newest of each url marked.
-- uses: saved_responses
SELECT *, row_number() OVER (PARTITION BY source_table, url ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_current
FROM saved_responses
WHERE good
