-- Other usable places within 1000 m of each usable place, of any brand and of its own brand.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1), usable AS (
  SELECT placeId, brand, CAST(geoCoordinates.latitude AS DOUBLE) AS lat, CAST(geoCoordinates.longitude AS DOUBLE) AS lon
  FROM latest
  WHERE isActive AND geoCoordinates.latitude IS NOT NULL AND geoCoordinates.longitude IS NOT NULL
    AND CAST(geoCoordinates.latitude AS DOUBLE) BETWEEN 49.4 AND 51.6
    AND CAST(geoCoordinates.longitude AS DOUBLE) BETWEEN 2.4 AND 6.5
    AND NOT (geoCoordinates.latitude = 0 AND geoCoordinates.longitude = 0)),
pairs AS (SELECT a.placeId, a.brand = b.brand AS same FROM usable a JOIN usable b ON a.placeId <> b.placeId
          WHERE 2 * 6371000 * asin(least(1, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 1000)
SELECT u.placeId, u.brand, count(p.placeId) AS neighbours, count(p.placeId) FILTER (WHERE p.same) AS same_brand_neighbours
FROM usable u LEFT JOIN pairs p USING (placeId) GROUP BY u.placeId, u.brand
