-- Each key's last staged row beside its entry in the current player documents.
-- uses: json_history_rows
SELECT appearance_key, h.player_id, fixture_id, minutes, points, goals_scored, assists, xg, npxg, xa
FROM (SELECT * FROM appearance_batches QUALIFY row_number() OVER (PARTITION BY appearance_key ORDER BY row_id DESC) = 1)
JOIN json_history_rows h ON appearance_key = h.player_id || '_' || h.gw || '_' || h.opponent_id
QUALIFY row_number() OVER (PARTITION BY appearance_key ORDER BY url DESC, entry_no DESC) = 1
