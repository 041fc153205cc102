-- The first occurrence of each report link.
-- uses: html_link_extract
SELECT DISTINCT ON (url, href) * EXCLUDE (is_report) FROM html_link_extract WHERE is_report ORDER BY link_no
