-- Each listed fixture from both sides.
SELECT league_id, gw, match_date, 'home' AS side, home_id AS team_id, away_id AS opponent_id FROM fixture_list
UNION ALL
SELECT league_id, gw, match_date, 'away', away_id, home_id FROM fixture_list
