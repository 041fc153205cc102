-- Each schedule row beside the report link of the same number.
-- uses: schedule_rows, html_link_extract
SELECT s.url, seq, match_date, home_name, away_name, href AS paired_link, match_link AS own_link,
       match_link IS DISTINCT FROM href AS shifted
FROM schedule_rows s JOIN html_link_extract l ON s.url = l.url AND s.seq = l.report_no
