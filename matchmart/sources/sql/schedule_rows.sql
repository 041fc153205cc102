-- The non-blank rows of each current schedule, typed.
-- uses: page_rows, page_verdicts, html_link_extract
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY row_no) - 1)::INTEGER AS seq,
       try_cast(regexp_extract(cells[list_position(header, 'Wk')], '^[+-]?\d+$') AS INTEGER) AS gw,
       try_strptime(cells[list_position(header, 'Date')], '%Y-%m-%d')::DATE AS match_date,
       cells[list_position(header, 'Home')] AS home_name,
       try_cast(cells[list_position(header, 'xG')] AS DOUBLE) AS home_xg,
       cells[list_position(header, 'Score')] AS score,
       try_cast(cells[list_position(header, 'xG.1')] AS DOUBLE) AS away_xg,
       cells[list_position(header, 'Away')] AS away_name,
       match_link
FROM page_rows
JOIN page_verdicts USING (source_table, fetch_id)
LEFT JOIN (SELECT url, row_no, arg_min(href, link_no) AS match_link FROM html_link_extract WHERE is_report GROUP BY ALL)
    USING (url, row_no)
WHERE source_table = 'schedule_pages' AND is_current AND verdict = 'ok' AND list_count(cells) > 0
