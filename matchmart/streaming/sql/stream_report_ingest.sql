-- The lines of each current report, with the response that they came from.
-- uses: report_lines
SELECT * EXCLUDE (is_current) FROM report_lines WHERE is_current
