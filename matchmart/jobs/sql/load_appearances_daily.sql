-- The same store, with each loaded row extracted on the day after its match.
-- uses: load_appearances, appearance_log
SELECT * REPLACE (
    CASE WHEN appearance_key IN (SELECT appearance_key FROM appearance_log) THEN match_date + 1
         ELSE extract_date END AS extract_date)
FROM load_appearances
