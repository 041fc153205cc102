-- The correlation of two team-mates' points over five or more shared matches.
-- uses: distinct_facts
WITH used AS (SELECT * FROM distinct_facts WHERE minutes >= 60 AND points IS NOT NULL)
SELECT team_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS matches,
       sum(a.points + b.points)::BIGINT AS joint_points,
       CASE WHEN count(DISTINCT a.points) > 1 AND count(DISTINCT b.points) > 1
            THEN round(corr(a.points, b.points), 9) END AS correlation
FROM used a JOIN used b USING (team_id, fixture_id)
WHERE a.player_id < b.player_id
GROUP BY team_id, a.player_id, b.player_id
HAVING count(*) >= 5
