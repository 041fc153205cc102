-- The listed fixtures of the half-open load window.
SELECT *, 'https://reports.example/en/matches/' || url_code AS url
FROM fixture_list WHERE match_date >= DATE '2022-08-05' AND match_date < DATE '2022-09-25'
