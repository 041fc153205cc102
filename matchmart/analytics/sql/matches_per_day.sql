-- Each league's listed matches on each day of the load window.
SELECT league_id, match_date, coalesce(matches, 0) AS matches
FROM (SELECT league_id, unnest(range(DATE '2022-08-05', DATE '2022-09-25', INTERVAL 1 DAY))::DATE AS match_date
      FROM (SELECT DISTINCT league_id FROM fixture_list WHERE league_id IS NOT NULL))
LEFT JOIN (SELECT league_id, match_date, count(*) AS matches FROM fixture_list GROUP BY ALL)
    USING (league_id, match_date)
