-- The cells of the schedule and player tables, with their text, their width and their first link.
-- This reads what the site puts in those tables: no rowspan, and only the commonest named entities.
-- uses: page_tables
WITH sections AS (
    SELECT source_table, fetch_id, table_no, in_head,
           regexp_split_to_array(
               CASE WHEN in_head THEN regexp_extract(markup, '(?is)<thead.*?</thead>')
                    ELSE regexp_replace(markup, '(?is)<thead.*?</thead>', '') END,
               '(?i)<tr\b[^>]*>')[2:] AS row_markups
    FROM (SELECT *, unnest([true, false]) AS in_head FROM page_tables)
    WHERE CASE source_table WHEN 'schedule_pages' THEN table_no = 0 ELSE table_no IN (3, 10) END
), table_rows AS (
    SELECT * EXCLUDE (row_markups), (generate_subscripts(row_markups, 1) - 1)::INTEGER AS row_no,
           string_split(regexp_replace(unnest(row_markups), '(?i)<t[dh]\b', chr(31) || '\0', 'g'), chr(31))[2:] AS cells
    FROM sections
), split AS (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell FROM table_rows
), decoded AS (
    SELECT *, list_transform(
        [regexp_replace(cell, '<[^>]*>', '', 'g'),
         regexp_extract(regexp_extract(cell, '(?i)<a\b[^>]*>'), '(?i)href=("[^"]*"|''[^'']*'')', 1)[2:-2]],
        lambda raw: array_to_string(list_transform(regexp_extract_all(raw, '&#?\w+;|[^&]+|&'), lambda piece: CASE
            WHEN piece LIKE '&#x%;' THEN chr(('0' || piece[3:-2])::INTEGER)
            WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INTEGER)
            ELSE coalesce(MAP {'&amp;': '&', '&quot;': '"', '&lt;': '<', '&gt;': '>',
                               '&nbsp;': ' ', '&ndash;': '–'}[piece], piece) END), '')) AS texts
    FROM split
)
SELECT source_table, fetch_id, table_no, in_head, row_no, cell_no,
       nullif(trim(regexp_replace(texts[1], '[\s\x{a0}]+', ' ', 'g')), '') AS content,
       coalesce(try_cast(regexp_extract(cell, '(?i)^<[^>]*colspan=\D?(\d+)', 1) AS INTEGER), 1) AS width,
       CASE WHEN cell ILIKE '<td%' THEN nullif(texts[2], '') END AS href
FROM decoded
