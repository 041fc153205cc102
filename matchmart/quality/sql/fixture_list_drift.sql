-- The report links on which the fixture list and the schedule disagree.
-- uses: schedule_rows
WITH listed AS (
    SELECT '/en/matches/' || url_code AS link, min(match_date) AS list_date, min(gw) AS list_gw, count(*) AS list_rows
    FROM fixture_list WHERE url_code IS NOT NULL GROUP BY ALL
), site AS (
    SELECT match_link AS link, min(match_date) AS site_date, min(gw) AS site_gw
    FROM schedule_rows WHERE match_link IS NOT NULL GROUP BY ALL
)
SELECT coalesce(listed.link, site.link) AS match_link,
       CASE WHEN listed.link IS NULL THEN 'not_listed' WHEN site.link IS NULL THEN 'not_on_site'
            WHEN list_date IS DISTINCT FROM site_date THEN 'date' WHEN list_gw IS DISTINCT FROM site_gw THEN 'gw'
            WHEN list_rows > 1 THEN 'repeated' END AS finding,
       list_date, site_date, list_gw, site_gw
FROM listed FULL JOIN site ON listed.link = site.link
WHERE finding IS NOT NULL
