-- The schedule rows with a filled cell, beside their header.
-- uses: page_rows, page_verdicts
SELECT url, row_no, header, cells
FROM page_rows JOIN page_verdicts USING (source_table, fetch_id)
WHERE source_table = 'schedule_pages' AND is_current AND verdict = 'ok' AND list_count(cells) > 0
