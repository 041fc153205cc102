-- The player lines of each current report.
-- uses: report_lines
SELECT * EXCLUDE (fetch_id, is_current) FROM report_lines WHERE is_current
