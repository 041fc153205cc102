-- Each team's last five matches going into each match.
-- uses: team_matches
SELECT fixture_id, side, team_id, (count(*) OVER form)::INTEGER AS form_matches,
       coalesce(sum(earned) OVER form, 0)::INTEGER AS form_points, avg(xgf) OVER form AS form_xgf,
       avg(xga) OVER form AS form_xga, avg(exp(-xga)) OVER form AS form_xcs,
       (match_date - max(match_date) OVER form)::INTEGER AS rest_days
FROM team_matches
WHERE earned IS NOT NULL AND match_date IS NOT NULL
WINDOW form AS (PARTITION BY team_id ORDER BY match_date, fixture_id, side DESC
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
