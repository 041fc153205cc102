-- The schedule rows with a filled cell.
-- uses: filled_rows
SELECT url, row_no, cells FROM filled_rows
