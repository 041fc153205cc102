-- The fixtures of the load window with their current report.
-- uses: filter_date_window, good_responses
SELECT f.*, fetch_id, body
FROM filter_date_window f JOIN good_responses USING (url)
WHERE source_table = 'report_pages' AND is_current
