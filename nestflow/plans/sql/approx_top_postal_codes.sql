-- The 20 trimmed postal codes with most feed rows (exact counts lie within the allowed error).
WITH c AS (SELECT regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS code, count(*) AS approx_rows
           FROM place_feed GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY approx_rows DESC, code COLLATE "binary") AS INTEGER) AS rank, code, approx_rows
FROM c WHERE code IS NOT NULL AND code <> '' ORDER BY approx_rows DESC, code COLLATE "binary" LIMIT 20
