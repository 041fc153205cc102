-- The running season's player archive.
-- uses: dated_entries, link_fixtures, site_matches, report_player_rows, player_info
WITH facts AS (
    SELECT e.* EXCLUDE (was_home), league_id, competition, match_link, home_id,
           CASE WHEN opponent_id = away_id THEN home_id ELSE away_id END AS team_id
    FROM dated_entries e JOIN link_fixtures USING (fixture_id)
    WHERE match_link IS NOT NULL AND league_id IS NOT NULL AND opponent_id IN (home_id, away_id)
      AND player_id IS NOT NULL AND e.gw IS NOT NULL AND kickoff_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, fixture_id ORDER BY url DESC, entry_no DESC) = 1
), expected AS (
    SELECT player_id, match_link, max(xg) AS xg, max(npxg) AS npxg, max(xa) AS xa
    FROM site_matches
    JOIN report_player_rows r ON r.url = 'https://reports.example' || match_link
    JOIN player_map ON name_key = player || '_' || CASE side WHEN 'home' THEN home_id ELSE away_id END
    GROUP BY player_id, match_link
)
SELECT player_id, fixture_id, league_id, competition, gw, kickoff_time, team_id, opponent_id,
       team_id = home_id AS was_home, position_code, price, selected, minutes, points, goals_scored, assists,
       clean_sheets, goals_conceded, own_goals, penalties_saved, penalties_missed, yellow_cards, red_cards, saves,
       bonus, bps, influence, creativity, threat, ict_index, xg, npxg, xa
FROM facts
LEFT JOIN expected USING (player_id, match_link)
LEFT JOIN (SELECT player_id, min(position_code) AS position_code FROM player_info GROUP BY player_id) USING (player_id)
