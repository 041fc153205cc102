-- The entries of each current player document, with the response that they came from.
-- uses: json_history_rows, good_responses
SELECT url, entry_no, fetch_id, player_id, fixture_id, opponent_id, gw, minutes, goals_scored, assists, clean_sheets,
       goals_conceded, own_goals, penalties_saved, penalties_missed, yellow_cards, red_cards, saves, bonus, bps,
       ict_index, selected, player_id || '_' || gw || '_' || opponent_id AS player_fixture_id
FROM json_history_rows JOIN good_responses USING (url)
WHERE source_table = 'player_docs' AND is_current
