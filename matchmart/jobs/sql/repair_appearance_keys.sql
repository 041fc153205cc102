-- One stored row per properly spelled key.
SELECT proper_key AS appearance_key, * EXCLUDE (appearance_key, proper_key), s.appearance_key AS old_key,
       count(*) OVER (PARTITION BY proper_key) AS merged_rows
FROM (SELECT *, player_id || '_' || gw || '_' || opponent_id AS proper_key FROM appearance_store) s
WHERE proper_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY proper_key ORDER BY extract_date DESC NULLS LAST, s.appearance_key) = 1
