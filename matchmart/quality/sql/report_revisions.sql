-- The lines whose expected figures changed since the previous usable fetch.
-- uses: page_verdicts, report_lines
WITH steps AS (
    SELECT fetch_id, lag(fetch_id) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS previous_fetch_id
    FROM page_verdicts WHERE source_table = 'report_pages' AND verdict = 'ok'
)
SELECT n.url, n.fetch_id, previous_fetch_id, n.side, n.row_no, n.player, o.xg AS old_xg, n.xg AS new_xg,
       o.npxg AS old_npxg, n.npxg AS new_npxg, o.xa AS old_xa, n.xa AS new_xa
FROM steps
JOIN report_lines n ON n.fetch_id = steps.fetch_id
JOIN report_lines o
    ON o.fetch_id = previous_fetch_id AND o.side = n.side AND o.row_no = n.row_no AND o.player = n.player
WHERE o.xg IS DISTINCT FROM n.xg OR o.npxg IS DISTINCT FROM n.npxg OR o.xa IS DISTINCT FROM n.xa
