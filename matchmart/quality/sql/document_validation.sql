-- The verdict on every current document.
-- uses: page_verdicts, api_documents
SELECT source_table, url, fetch_id, verdict FROM page_verdicts WHERE is_current
UNION ALL
SELECT source_table, url, fetch_id, verdict FROM api_documents WHERE is_current
