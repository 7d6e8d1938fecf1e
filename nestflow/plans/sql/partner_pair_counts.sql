-- Places listing each pair of distinct selling partners together in their latest record.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
p AS (SELECT DISTINCT placeId, unnest(sellingPartners) AS partner FROM latest),
q AS (SELECT * FROM p WHERE partner IS NOT NULL AND partner <> '')
SELECT a.partner AS partner_a, b.partner AS partner_b, count(*) AS places
FROM q a JOIN q b ON a.placeId = b.placeId AND a.partner COLLATE "binary" < b.partner COLLATE "binary"
GROUP BY ALL
