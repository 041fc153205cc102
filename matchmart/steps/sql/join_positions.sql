-- Players beside the position entries of their snapshot.
-- uses: snapshot_entries
SELECT p.url, p.id, p.element_type, t.singular_name_short, t.singular_name
FROM snapshot_entries p JOIN snapshot_entries t ON t.fetch_id = p.fetch_id AND t.id = p.element_type
WHERE p.is_current AND p.array_name = 'elements' AND t.array_name = 'element_types'
