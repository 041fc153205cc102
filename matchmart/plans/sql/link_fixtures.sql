-- Each API fixture, as most of its entries give it, with the site's match of the same day and teams.
-- uses: dated_entries, site_matches
WITH claims AS (
    SELECT fixture_id, gw, kickoff_time::DATE AS day, CASE WHEN NOT was_home THEN opponent_id END AS home,
           CASE WHEN was_home THEN opponent_id END AS away
    FROM dated_entries WHERE fixture_id IS NOT NULL
), votes AS (
    SELECT *, count(gw) OVER (PARTITION BY fixture_id, gw) AS for_gw,
           count(day) OVER (PARTITION BY fixture_id, day) AS for_day,
           count(home) OVER (PARTITION BY fixture_id, home) AS for_home,
           count(away) OVER (PARTITION BY fixture_id, away) AS for_away
    FROM claims
), fixtures AS (
    SELECT fixture_id, first(gw ORDER BY for_gw DESC, gw) AS gw, first(day ORDER BY for_day DESC, day) AS match_date,
           first(home ORDER BY for_home DESC, home) AS home_id, first(away ORDER BY for_away DESC, away) AS away_id
    FROM votes GROUP BY fixture_id
)
SELECT fixture_id, league_id, competition, gw, match_date, home_id, away_id, home_goals, away_goals, home_xg, away_xg,
       site_gw, match_link
FROM fixtures
LEFT JOIN site_matches USING (match_date, home_id, away_id)
LEFT JOIN (SELECT home_id, min(league_id) AS league_id FROM fixture_list GROUP BY home_id) USING (home_id)
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY url, seq) = 1
