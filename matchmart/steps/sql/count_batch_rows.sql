-- The size of the next load.
-- uses: appearance_log
SELECT count(*) AS offered, count(*) - count(appearance_key) AS rejected FROM appearance_log
