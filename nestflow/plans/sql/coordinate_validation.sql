-- Latest coordinates that are missing, zero, swapped or outside the service area.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
c AS (SELECT placeId, brand, geoCoordinates.latitude AS latitude, geoCoordinates.longitude AS longitude,
        geoCoordinates IS NULL OR geoCoordinates.latitude IS NULL OR geoCoordinates.longitude IS NULL AS missing,
        CAST(geoCoordinates.latitude AS DOUBLE) BETWEEN 49.4 AND 51.6
          AND CAST(geoCoordinates.longitude AS DOUBLE) BETWEEN 2.4 AND 6.5 AS inside,
        CAST(geoCoordinates.longitude AS DOUBLE) BETWEEN 49.4 AND 51.6
          AND CAST(geoCoordinates.latitude AS DOUBLE) BETWEEN 2.4 AND 6.5 AS inside_swapped
      FROM latest),
i AS (SELECT *, CASE WHEN missing THEN 'missing' WHEN latitude = 0 AND longitude = 0 THEN 'zero'
                     WHEN NOT inside AND inside_swapped THEN 'swapped' WHEN NOT inside THEN 'outside_area' END AS issue
      FROM c)
SELECT placeId, brand, latitude, longitude, issue FROM i WHERE issue IS NOT NULL
