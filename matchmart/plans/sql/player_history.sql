-- The squads' scoring rows as published.
-- uses: squad_scoring
SELECT * EXCLUDE (kickoff_time) FROM squad_scoring
