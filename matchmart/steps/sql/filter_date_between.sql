-- The played matches of the closed date range.
-- uses: match_list
SELECT * FROM match_list WHERE match_date BETWEEN DATE '2022-08-05' AND DATE '2022-09-25'
