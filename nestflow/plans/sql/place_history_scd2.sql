-- Versions of each place: runs of consecutive pull rows with equal tracked fields, with validity times.
WITH f AS (SELECT *, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS pull_date FROM place_feed WHERE placeId IS NOT NULL),
pr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId, brand, pull_date ORDER BY ingested_at DESC, pulled_at DESC) AS rn FROM f) WHERE rn = 1),
t AS (SELECT placeId, pulled_at, pull_date,
             {'ensign': ensign, 'commercialName': commercialName, 'branchId': branchId, 'sourceStatus': sourceStatus,
              'placeType': placeType, 'sellingPartners': sellingPartners, 'handoverServices': handoverServices,
              'geoCoordinates': geoCoordinates, 'address': address, 'moreInfoUrl': moreInfoUrl, 'routeUrl': routeUrl,
              'isActive': isActive, 'temporaryClosures': temporaryClosures} AS t FROM pr),
c AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY placeId ORDER BY pulled_at, pull_date) IS NOT DISTINCT FROM t
                     THEN 0 ELSE 1 END AS new FROM t),
v AS (SELECT *, CAST(sum(new) OVER (PARTITION BY placeId ORDER BY pulled_at, pull_date ROWS UNBOUNDED PRECEDING) AS INTEGER)
                AS version FROM c),
g AS (SELECT placeId, version, min(pulled_at) AS valid_from, arg_min(t, pulled_at) AS t FROM v GROUP BY ALL)
SELECT placeId, version, valid_from, lead(valid_from) OVER (PARTITION BY placeId ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY placeId ORDER BY version) IS NULL AS is_current, t.*
FROM g
