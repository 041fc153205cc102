-- The history entries of each current player document, typed.
-- uses: history_entries
SELECT url, entry_no, player_id, fixture_id, opponent_id,
       timezone('UTC', try_cast(kickoff_time AS TIMESTAMPTZ)) AS kickoff_time, gw, points, minutes,
       goals_scored, assists, clean_sheets, goals_conceded, own_goals, penalties_saved, penalties_missed,
       yellow_cards, red_cards, saves, bonus, bps,
       x[1] AS influence, x[2] AS creativity, x[3] AS threat, x[4] AS ict_index, selected
FROM (
    SELECT *, list_transform(try_cast([influence, creativity, threat, ict_index] AS DOUBLE[]),
                             lambda number: CASE WHEN isfinite(number) THEN number END) AS x
    FROM history_entries
)
