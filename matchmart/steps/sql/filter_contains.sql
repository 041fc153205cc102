-- The links that contain the competition's name.
-- uses: html_link_extract
SELECT url, link_no, href FROM html_link_extract WHERE is_report
