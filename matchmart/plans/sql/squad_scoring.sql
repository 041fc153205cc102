-- Scoring rows in the date range for the squads of the teams seen in reports.
-- uses: player_info, player_match_xg, json_history_rows
SELECT h.player_id, fixture_id, minutes, points, gw, goals_scored, assists, clean_sheets, goals_conceded, own_goals,
       penalties_saved, penalties_missed, yellow_cards, red_cards, saves, bonus, bps,
       influence, creativity, threat, ict_index, team_id, opponent_id, kickoff_time
FROM player_info p JOIN json_history_rows h ON url = 'https://game.example/api/element-summary/' || p.player_id || '/'
WHERE team_id IN (SELECT team_id FROM player_match_xg)
  AND kickoff_time::DATE BETWEEN DATE '2022-08-05' AND DATE '2022-09-25'
