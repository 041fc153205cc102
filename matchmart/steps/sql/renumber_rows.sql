-- The kept schedule rows, numbered without gaps.
-- uses: filled_rows
SELECT url, row_no, (row_number() OVER (PARTITION BY url ORDER BY row_no) - 1)::INTEGER AS seq FROM filled_rows
