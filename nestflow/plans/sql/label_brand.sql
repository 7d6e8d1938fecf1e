-- The records of brand clp with the constant brand_name appended.
SELECT *, 'clp' AS brand_name FROM place_feed WHERE brand = 'clp'
