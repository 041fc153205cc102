-- Each league's final table.
-- uses: team_matches
SELECT league_id, team_id,
       (row_number() OVER (PARTITION BY league_id
                           ORDER BY points DESC, gf - ga DESC, gf DESC, team_id))::INTEGER AS place,
       * EXCLUDE (league_id, team_id)
FROM (
    SELECT league_id, team_id, count(*) AS played, count(*) FILTER (earned = 3) AS won,
           count(*) FILTER (earned = 1) AS drawn, count(*) FILTER (earned = 0) AS lost, sum(gf)::BIGINT AS gf,
           sum(ga)::BIGINT AS ga, sum(earned)::BIGINT AS points, count(*) FILTER (ga = 0) AS clean_sheets,
           sum(xgf) AS xgf, sum(xga) AS xga, sum(exp(-xga)) AS xcs
    FROM team_matches WHERE earned IS NOT NULL GROUP BY league_id, team_id
)
