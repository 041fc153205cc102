-- Each scoring row with its player's team and price at kickoff.
-- uses: json_history_rows, player_dimension_history
SELECT url, entry_no, h.player_id, fixture_id, v.team_id AS team_then, v.price AS price_then, team_now,
       coalesce(v.team_id <> team_now, false) AS moved
FROM json_history_rows h
LEFT JOIN player_dimension_history v ON v.player_id = h.player_id AND valid_from <= kickoff_time
LEFT JOIN (SELECT player_id, team_id AS team_now FROM player_dimension_history WHERE valid_to IS NULL) n
    ON n.player_id = h.player_id
QUALIFY row_number() OVER (PARTITION BY url, entry_no ORDER BY version_no DESC) = 1
