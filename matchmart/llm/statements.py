"""DuckDB reference SQL for the corpus queries, to the extent that SQL can express their results."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload_digest) END AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN nullif(original, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""

# Assumes unique ids; the order of rows that share an id is unspecified.
BALANCED_SHARDS_SQL = """
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents
), placed AS (
    SELECT doc_id, size,
           CAST(8 * (2 * sum(size) OVER (ORDER BY doc_id) - size) // (2 * sum(size) OVER ()) AS INTEGER) AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""
