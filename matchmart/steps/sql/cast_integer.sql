-- Gameweek texts and their values.
-- uses: filled_rows
SELECT url, row_no, cells[list_position(header, 'Wk')] AS text,
       try_cast(regexp_extract(text, '^[+-]?\d+$') AS INTEGER) AS gw
FROM filled_rows
