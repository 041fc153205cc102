-- What each staged batch would do to the store.
WITH history AS (
    SELECT appearance_key, row_id, batch_id, to_json([team_id::VARCHAR, match_date::VARCHAR, pos]) AS context,
           to_json([mins, gls, ast, xg, npxg, xa]) AS figures
    FROM (SELECT * FROM appearance_store UNION BY NAME SELECT * FROM appearance_batches)
), effects AS (
    SELECT batch_id,
           CASE WHEN appearance_key IS NULL THEN 'rejected' WHEN row_number() OVER loads = 1 THEN 'inserted'
                WHEN context = lag(context) OVER loads AND figures = lag(figures) OVER loads THEN 'unchanged'
                ELSE 'changed' END AS effect
    FROM history
    WINDOW loads AS (PARTITION BY appearance_key ORDER BY row_id NULLS FIRST)
)
SELECT batch_id, count(*) AS batch_rows, count(*) FILTER (effect = 'rejected') AS rejected,
       count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'changed') AS changed,
       count(*) FILTER (effect = 'unchanged') AS unchanged
FROM effects WHERE batch_id IS NOT NULL GROUP BY batch_id
