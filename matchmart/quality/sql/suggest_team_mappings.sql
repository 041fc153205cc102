-- For each name that the team crosswalk fails on, the id that most of its matches point to.
-- uses: unmapped_teams, link_fixtures
WITH played AS (
    SELECT team_name, match_date, home_name, away_name
    FROM (SELECT DISTINCT match_date, home_name, away_name FROM schedule_rows WHERE match_link IS NOT NULL)
    JOIN unmapped_teams ON team_name IN (home_name, away_name)
), votes AS (
    SELECT p.team_name, match_date, home_name, away_name, home_id AS team_id
    FROM played p JOIN link_fixtures USING (match_date) JOIN team_map m ON m.team_name = away_name AND team_id = away_id
    WHERE p.team_name = home_name
    UNION
    SELECT p.team_name, match_date, home_name, away_name, away_id
    FROM played p JOIN link_fixtures USING (match_date) JOIN team_map m ON m.team_name = home_name AND team_id = home_id
    WHERE p.team_name = away_name
), leaders AS (
    SELECT team_name, team_id, count(*) AS support FROM votes WHERE team_id IS NOT NULL GROUP BY team_name, team_id
    QUALIFY support = max(support) OVER (PARTITION BY team_name)
)
SELECT team_name, matches, min(team_id) AS team_id, coalesce(max(support), 0) AS support,
       count(team_id)::INTEGER AS tied
FROM (SELECT team_name, count(*) AS matches FROM played GROUP BY team_name)
LEFT JOIN leaders USING (team_name)
GROUP BY team_name, matches
