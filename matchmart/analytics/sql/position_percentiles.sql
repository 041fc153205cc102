-- Each appearance's cumulative share among those of its competition and position.
-- uses: distinct_facts
SELECT player_id, fixture_id, competition, position_code,
       CASE WHEN points IS NOT NULL THEN
           cume_dist() OVER (PARTITION BY competition, position_code, points IS NULL ORDER BY points)
       END AS points_percentile,
       CASE WHEN ict_index IS NOT NULL THEN
           cume_dist() OVER (PARTITION BY competition, position_code, ict_index IS NULL ORDER BY ict_index)
       END AS ict_percentile,
       CASE WHEN xg IS NOT NULL THEN
           cume_dist() OVER (PARTITION BY competition, position_code, xg IS NULL ORDER BY xg)
       END AS xg_percentile
FROM distinct_facts
WHERE minutes > 0 AND position_code IS NOT NULL
