-- The entries of the three arrays of every usable snapshot response, current or not.
-- uses: api_documents
WITH arrays AS (
    SELECT *, json_extract(document, '$.' || array_name)::JSON[] AS entries
    FROM (SELECT *, unnest(['elements', 'teams', 'element_types']) AS array_name
          FROM api_documents WHERE source_table = 'snapshot_docs' AND verdict = 'ok')
), fields AS (
    SELECT *, list_transform(
        json_extract(entry, ['code', 'id', 'element_type', 'team', 'team_code', 'now_cost',
                             'played', 'win', 'draw', 'loss', 'position', 'points']),
        lambda field: try_cast(regexp_extract(field::VARCHAR, '^-?\d+$') AS BIGINT)) AS n
    FROM (SELECT url, fetch_id, fetched_at, is_current, array_name,
                 (generate_subscripts(entries, 1) - 1)::INTEGER AS entry_no, unnest(entries) AS entry FROM arrays)
)
SELECT url, fetch_id, fetched_at, is_current, array_name, entry_no,
       n[1] AS code, n[2] AS id, n[3] AS element_type, n[4] AS team, n[5] AS team_code,
       try_cast(n[6] AS INTEGER) AS now_cost,
       entry ->> 'web_name' AS web_name, entry ->> 'selected_by_percent' AS selected_by_percent,
       entry ->> 'first_name' AS first_name, entry ->> 'second_name' AS second_name,
       entry ->> 'name' AS name, entry ->> 'short_name' AS short_name,
       try_cast(n[7] AS INTEGER) AS played, try_cast(n[8] AS INTEGER) AS win, try_cast(n[9] AS INTEGER) AS draw,
       try_cast(n[10] AS INTEGER) AS loss, try_cast(n[11] AS INTEGER) AS position, try_cast(n[12] AS INTEGER) AS points,
       entry ->> 'singular_name' AS singular_name, entry ->> 'singular_name_short' AS singular_name_short,
       entry ->> 'plural_name' AS plural_name
FROM fields
