-- The store after a trip through CSV, which writes empty text like null.
SELECT * REPLACE (nullif(appearance_key, '') AS appearance_key, nullif(player, '') AS player, nullif(pos, '') AS pos)
FROM appearance_store
