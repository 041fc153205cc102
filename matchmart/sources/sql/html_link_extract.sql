-- The links of each current schedule table, with the distinct report links numbered.
-- uses: good_responses, page_cells
WITH links AS (
    SELECT url, (row_number() OVER (PARTITION BY url ORDER BY row_no, cell_no) - 1)::INTEGER AS link_no, row_no, href,
           contains(href, competition) AS is_report
    FROM page_cells JOIN good_responses USING (source_table, fetch_id)
    WHERE source_table = 'schedule_pages' AND is_current AND NOT in_head AND href IS NOT NULL
), firsts AS (
    SELECT url, min(link_no) AS link_no FROM links WHERE is_report GROUP BY url, href
)
SELECT *
FROM links
LEFT JOIN (SELECT *, (row_number() OVER (PARTITION BY url ORDER BY link_no) - 1)::INTEGER AS report_no FROM firsts)
    USING (url, link_no)
