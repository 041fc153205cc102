-- Stored keys beside their proper spelling.
SELECT appearance_key, player_id || '_' || gw || '_' || opponent_id AS proper_key FROM appearance_store
