-- The ten regulars with the most points for their price, per competition and position.
-- uses: distinct_facts
SELECT competition, position_code,
       (row_number() OVER (PARTITION BY competition, position_code
                           ORDER BY points / price DESC, points DESC, player_id))::INTEGER AS place,
       player_id, minutes, points, price, points / price AS points_per_price
FROM (
    SELECT player_id, sum(coalesce(minutes, 0))::BIGINT AS minutes, sum(coalesce(points, 0))::BIGINT AS points,
           last(COLUMNS(['competition', 'position_code', 'price']) ORDER BY kickoff_time, fixture_id)
    FROM distinct_facts GROUP BY player_id
)
WHERE minutes >= 450 AND position_code IS NOT NULL AND price > 0
QUALIFY place <= 10
