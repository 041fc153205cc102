-- Forecast against kept clean sheets, by tenth of the chance.
-- uses: team_matches
SELECT competition, least(floor(10 * xcs), 9)::INTEGER AS band, count(*) AS sides, avg(xcs) AS mean_xcs,
       avg(kept) AS observed_rate, avg(pow(xcs - kept, 2)) AS brier
FROM (SELECT competition, exp(-xga) AS xcs, (ga = 0)::INTEGER AS kept
      FROM team_matches WHERE ga IS NOT NULL AND xga >= 0)
GROUP BY ALL
