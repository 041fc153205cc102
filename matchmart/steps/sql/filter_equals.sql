-- The largest squad.
-- uses: player_info
SELECT * FROM player_info
WHERE team_id = (
    SELECT team_id FROM player_info WHERE team_id IS NOT NULL GROUP BY team_id ORDER BY count(*) DESC, team_id LIMIT 1
)
