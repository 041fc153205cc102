-- The body rows of the schedule and player tables, beside their header.
-- uses: page_cells, page_headings
SELECT source_table, fetch_id, table_no, row_no, header, list_resize(cells, greatest(len(cells), len(header))) AS cells
FROM (
    SELECT source_table, fetch_id, table_no, row_no, flatten(list(repeat([content], width) ORDER BY cell_no)) AS cells
    FROM page_cells WHERE NOT in_head GROUP BY ALL
)
JOIN page_headings USING (source_table, fetch_id, table_no)
