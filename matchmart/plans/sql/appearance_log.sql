-- The keyed appearances that a load offers the warehouse.
-- uses: ordered_appearances
SELECT * EXCLUDE (turn) FROM ordered_appearances
