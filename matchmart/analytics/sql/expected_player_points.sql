-- Each player's points with expected figures in place of actual ones.
-- uses: distinct_facts
SELECT player_id, count(*) AS fixtures, sum(coalesce(points, 0))::BIGINT AS points,
       round(sum(
           coalesce(points, 0)
           + CASE position_code WHEN 'GKP' THEN 6 WHEN 'DEF' THEN 6 WHEN 'MID' THEN 5 ELSE 4 END
             * coalesce(xg - coalesce(goals_scored, 0), 0)
           + 3 * coalesce(xa - coalesce(assists, 0), 0)
           + CASE WHEN coalesce(minutes, 0) < 60 THEN 0 WHEN position_code IN ('GKP', 'DEF') THEN 4
                  WHEN position_code = 'MID' THEN 1 ELSE 0 END
             * coalesce(exp(-if(opponent_id = home_id, home_xg, away_xg)) - coalesce(clean_sheets, 0), 0)
       ), 6) AS expected_points
FROM distinct_facts LEFT JOIN match_archive USING (fixture_id)
GROUP BY player_id
