-- The current body of each url.
-- uses: good_responses
SELECT source_table, url, fetch_id, body FROM good_responses WHERE is_current
