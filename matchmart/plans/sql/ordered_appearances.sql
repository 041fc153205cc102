-- The appearances of the listed fixtures, numbered in the order in which a load applies them.
-- uses: report_player_rows
SELECT player_id || '_' || gw || '_' || opponent_id AS appearance_key, player_id, team_id, opponent_id, gw,
       DATE '2022-09-25' AS extract_date, match_date, player, pos, mins, gls, ast, xg, npxg, xa,
       row_number() OVER (ORDER BY match_date, url_code, side DESC, row_no, team_id NULLS FIRST) AS turn
FROM (
    SELECT *, if(side = 'home', home_id, away_id) AS team_id, if(side = 'home', away_id, home_id) AS opponent_id
    FROM fixture_list JOIN report_player_rows ON url = 'https://reports.example/en/matches/' || url_code
    WHERE match_date >= DATE '2022-08-05' AND match_date < DATE '2022-09-25'
)
LEFT JOIN player_map ON name_key = player || '_' || team_id
