-- The player archive without its repeated rows.
SELECT DISTINCT * FROM player_archive
