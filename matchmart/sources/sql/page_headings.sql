-- The column names of the schedule and player tables, with repeats numbered.
-- uses: page_cells
WITH spread AS (
    SELECT *, unnest(range(width)) AS part
    FROM (SELECT * FROM page_cells WHERE in_head
          QUALIFY row_no = max(row_no) OVER (PARTITION BY source_table, fetch_id, table_no))
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, fetch_id, table_no ORDER BY cell_no, part) AS column_no,
           row_number() OVER (PARTITION BY source_table, fetch_id, table_no, content ORDER BY cell_no, part) - 1 AS seen
    FROM spread
)
SELECT source_table, fetch_id, table_no,
       list(CASE WHEN seen = 0 THEN content ELSE content || '.' || seen END ORDER BY column_no) AS header
FROM numbered
GROUP BY ALL
