-- The archive's expected figures, with null as 0.
SELECT player_id, fixture_id, minutes, coalesce(xg, 0) AS xg, coalesce(npxg, 0) AS npxg, coalesce(xa, 0) AS xa
FROM player_archive
