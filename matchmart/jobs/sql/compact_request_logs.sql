-- Each url's runs of good responses with the same body.
-- uses: good_responses
WITH compared AS (
    SELECT *,
           body IS DISTINCT FROM lag(body) OVER (PARTITION BY source_table, url ORDER BY fetched_at, fetch_id) AS opens
    FROM good_responses
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_table, url ORDER BY fetched_at, fetch_id) AS run
    FROM compared
)
SELECT source_table, url, run::INTEGER AS version_no,
       first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, min(fetched_at) AS first_seen,
       last(fetch_id ORDER BY fetched_at, fetch_id) AS last_fetch_id, max(fetched_at) AS last_seen,
       max(strlen(body)) AS body_bytes
FROM numbered
GROUP BY source_table, url, run
