-- The crosswalk key of each reported name and team.
-- uses: stamp_context
SELECT player, team_id, count(*) AS lines, player || '_' || team_id AS name_key FROM stamp_context GROUP BY ALL
