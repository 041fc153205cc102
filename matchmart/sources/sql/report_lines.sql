-- The complete player lines of every usable report response, current or not.
-- uses: page_rows, page_verdicts
SELECT url, if(table_no = 3, 'home', 'away') AS side, row_no,
       cells[list_position(header, 'Player')] AS player,
       cells[list_position(header, 'Pos')] AS pos,
       try_cast(regexp_extract(cells[list_position(header, 'Min')], '^[+-]?\d+$') AS INTEGER) AS mins,
       try_cast(regexp_extract(cells[list_position(header, 'Gls')], '^[+-]?\d+$') AS INTEGER) AS gls,
       try_cast(regexp_extract(cells[list_position(header, 'Ast')], '^[+-]?\d+$') AS INTEGER) AS ast,
       try_cast(cells[list_position(header, 'xG')] AS DOUBLE) AS xg,
       try_cast(cells[list_position(header, 'npxG')] AS DOUBLE) AS npxg,
       try_cast(cells[list_position(header, 'xA')] AS DOUBLE) AS xa,
       fetch_id, is_current
FROM page_rows JOIN page_verdicts USING (source_table, fetch_id)
WHERE source_table = 'report_pages' AND verdict = 'ok' AND list_count(cells) = len(cells)
