-- The 20 trimmed postal codes with most active latest places.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
c AS (SELECT regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS code, count(*) AS places
      FROM latest WHERE isActive GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY places DESC, code COLLATE "binary") AS INTEGER) AS rank, code, places
FROM c WHERE code <> '' ORDER BY places DESC, code COLLATE "binary" LIMIT 20
