-- The nearest usable place of another brand for every usable place (ties: smaller id).
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1), usable AS (
  SELECT placeId, brand, CAST(geoCoordinates.latitude AS DOUBLE) AS lat, CAST(geoCoordinates.longitude AS DOUBLE) AS lon
  FROM latest
  WHERE isActive AND geoCoordinates.latitude IS NOT NULL AND geoCoordinates.longitude IS NOT NULL
    AND CAST(geoCoordinates.latitude AS DOUBLE) BETWEEN 49.4 AND 51.6
    AND CAST(geoCoordinates.longitude AS DOUBLE) BETWEEN 2.4 AND 6.5
    AND NOT (geoCoordinates.latitude = 0 AND geoCoordinates.longitude = 0)),
d AS (SELECT a.placeId, a.brand, b.placeId AS nearest_placeId, b.brand AS nearest_brand, 2 * 6371000 * asin(least(1, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_m
      FROM usable a JOIN usable b ON a.brand <> b.brand)
SELECT placeId, brand, nearest_placeId, nearest_brand, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY distance_m, nearest_placeId) AS rn FROM d) WHERE rn = 1
