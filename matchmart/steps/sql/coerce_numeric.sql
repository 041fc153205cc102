-- The distinct index texts and their values.
-- uses: history_entries
SELECT field, text, CASE WHEN isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
       count(*) AS entries
FROM (SELECT unnest(['influence', 'creativity', 'threat', 'ict_index']) AS field,
             unnest([influence, creativity, threat, ict_index]) AS text FROM history_entries)
GROUP BY field, text
