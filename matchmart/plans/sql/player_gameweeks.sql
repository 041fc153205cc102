-- The whole scoring history of every listed player.
-- uses: snapshot_dimensions, json_history_rows
SELECT player_id, fixture_id, opponent_id, gw, minutes, goals_scored, assists, clean_sheets, goals_conceded, own_goals,
       penalties_saved, penalties_missed, yellow_cards, red_cards, saves, bonus, bps, ict_index, selected,
       player_id || '_' || gw || '_' || opponent_id AS player_fixture_id
FROM snapshot_dimensions JOIN json_history_rows ON url = 'https://game.example/api/element-summary/' || id || '/'
WHERE source_table = 'players'
