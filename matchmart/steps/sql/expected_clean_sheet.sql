-- Each side's chance of a clean sheet.
-- uses: team_matches
SELECT fixture_id, side, team_id, xga, exp(-xga) AS xcs FROM team_matches
