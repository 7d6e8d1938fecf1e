-- Usable places (active, coordinates inside the service area) per brand and 0.01-degree cell.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1), usable AS (
  SELECT placeId, brand, CAST(geoCoordinates.latitude AS DOUBLE) AS lat, CAST(geoCoordinates.longitude AS DOUBLE) AS lon
  FROM latest
  WHERE isActive AND geoCoordinates.latitude IS NOT NULL AND geoCoordinates.longitude IS NOT NULL
    AND CAST(geoCoordinates.latitude AS DOUBLE) BETWEEN 49.4 AND 51.6
    AND CAST(geoCoordinates.longitude AS DOUBLE) BETWEEN 2.4 AND 6.5
    AND NOT (geoCoordinates.latitude = 0 AND geoCoordinates.longitude = 0))
SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon, brand,
       count(*) AS places
FROM usable GROUP BY ALL
