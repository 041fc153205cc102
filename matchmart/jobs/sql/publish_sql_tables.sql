-- The scoring history with the smallest of each name, and the stored appearance's expected figures.
-- uses: player_gameweeks, load_appearances, snapshot_dimensions
WITH teams AS (
    SELECT id, name FROM snapshot_dimensions WHERE source_table = 'teams'
), players AS (
    SELECT p.id, min(p.web_name) AS player_name, min(t.name) AS team_name, min(e.singular_name_short) AS position_code
    FROM snapshot_dimensions p
    LEFT JOIN teams t ON t.id = p.team
    LEFT JOIN snapshot_dimensions e ON e.source_table = 'element_types' AND e.id = p.element_type
    WHERE p.source_table = 'players'
    GROUP BY p.id
)
SELECT g.player_id, fixture_id, g.gw, player_name, team_name, position_code,
       (SELECT min(name) FROM teams WHERE teams.id = g.opponent_id) AS opponent_name,
       minutes, goals_scored, assists, xg, npxg, xa
FROM player_gameweeks g
LEFT JOIN players ON players.id = g.player_id
LEFT JOIN load_appearances ON appearance_key = player_fixture_id
