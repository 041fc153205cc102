-- The column names of each usable player table.
-- uses: page_headings, page_verdicts
SELECT url, if(table_no = 3, 'home', 'away') AS side, header
FROM page_headings JOIN page_verdicts USING (source_table, fetch_id)
WHERE source_table = 'report_pages' AND is_current AND verdict = 'ok'
