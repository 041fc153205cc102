-- Each appearance's expected figures, with the name resolved.
-- uses: match_list, report_player_rows
SELECT gw, player, player_id, pos, 1 AS played, xg, npxg, xa, xcs, team_id, opponent_id
FROM (
    SELECT *, if(side = 'home', home_id, away_id) AS team_id, if(side = 'home', away_id, home_id) AS opponent_id,
           exp(-if(side = 'home', away_xg, home_xg)) AS xcs
    FROM match_list JOIN report_player_rows ON url = 'https://reports.example' || match_link
    WHERE match_date BETWEEN DATE '2022-08-05' AND DATE '2022-09-25'
)
LEFT JOIN player_map ON name_key = player || '_' || team_id
