-- All leagues' listed matches on each day of the load window.
-- uses: matches_per_day
SELECT match_date, sum(matches)::BIGINT AS matches FROM matches_per_day GROUP BY match_date
