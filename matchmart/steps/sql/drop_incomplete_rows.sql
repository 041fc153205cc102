-- The report lines without a blank cell.
-- uses: page_rows, page_verdicts
SELECT url, if(table_no = 3, 'home', 'away') AS side, row_no, cells
FROM page_rows JOIN page_verdicts USING (source_table, fetch_id)
WHERE source_table = 'report_pages' AND is_current AND verdict = 'ok' AND list_count(cells) = len(cells)
