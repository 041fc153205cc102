-- Each player's last five fixtures, and appearances since a goal or assist, going into each fixture.
-- uses: distinct_facts
WITH formed AS (
    SELECT *, count(*) OVER form AS form_fixtures, sum(minutes) OVER form AS form_minutes,
           sum(points) OVER form AS form_points, sum(coalesce(xg, 0) + coalesce(xa, 0)) OVER form AS form_xgi,
           count(*) FILTER (goals_scored > 0 OR assists > 0) OVER earlier AS returns_so_far
    FROM distinct_facts
    WINDOW career AS (PARTITION BY player_id ORDER BY kickoff_time, fixture_id),
           form AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           earlier AS (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT player_id, fixture_id, form_fixtures::INTEGER AS form_fixtures,
       coalesce(form_minutes, 0)::BIGINT AS form_minutes,
       coalesce(form_points, 0)::BIGINT AS form_points, round(coalesce(form_xgi, 0), 6) AS form_xgi,
       (count(*) FILTER (minutes > 0) OVER (PARTITION BY player_id, returns_so_far ORDER BY kickoff_time, fixture_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INTEGER AS drought
FROM formed
