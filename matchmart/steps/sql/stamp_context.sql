-- Report lines with their fixture's details.
-- uses: filter_date_window, report_player_rows
SELECT r.*, gw, match_date, if(side = 'home', home_id, away_id) AS team_id,
       if(side = 'home', away_id, home_id) AS opponent_id
FROM report_player_rows r JOIN filter_date_window USING (url)
