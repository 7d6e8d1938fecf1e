-- Places per brand listing each selling partner in their latest record.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
p AS (SELECT DISTINCT placeId, brand, unnest(sellingPartners) AS partner FROM latest)
SELECT brand, partner, count(*) AS places FROM p WHERE partner IS NOT NULL AND partner <> '' GROUP BY ALL
