-- The fixture list, which a trip through the warehouse leaves unchanged.
SELECT * FROM fixture_list
