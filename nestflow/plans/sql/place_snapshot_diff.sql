-- Places added, removed or changed between the two latest pull dates, per brand.
WITH f AS (SELECT *, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS pull_date FROM place_feed WHERE placeId IS NOT NULL),
pr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId, brand, pull_date ORDER BY ingested_at DESC, pulled_at DESC) AS rn FROM f) WHERE rn = 1),
days AS (SELECT max(pull_date) AS d2 FROM f),
d1 AS (SELECT max(pull_date) AS d1 FROM f WHERE pull_date < (SELECT d2 FROM days)),
a AS (SELECT * FROM pr WHERE pull_date = (SELECT d1 FROM d1)),
b AS (SELECT * FROM pr WHERE pull_date = (SELECT d2 FROM days)),
j AS (SELECT coalesce(a.brand, b.brand) AS brand, coalesce(a.placeId, b.placeId) AS placeId, a.placeId IS NULL AS only_b,
             b.placeId IS NULL AS only_a,
             list_filter(['ensign', 'commercialName', 'branchId', 'sourceStatus', 'placeType', 'sellingPartners',
                          'handoverServices', 'geoCoordinates', 'address', 'moreInfoUrl', 'routeUrl', 'isActive',
                          'temporaryClosures'],
               lambda n, i: [a.ensign IS DISTINCT FROM b.ensign, a.commercialName IS DISTINCT FROM b.commercialName,
                             a.branchId IS DISTINCT FROM b.branchId, a.sourceStatus IS DISTINCT FROM b.sourceStatus,
                             a.placeType IS DISTINCT FROM b.placeType, a.sellingPartners IS DISTINCT FROM b.sellingPartners,
                             a.handoverServices IS DISTINCT FROM b.handoverServices,
                             a.geoCoordinates IS DISTINCT FROM b.geoCoordinates, a.address IS DISTINCT FROM b.address,
                             a.moreInfoUrl IS DISTINCT FROM b.moreInfoUrl, a.routeUrl IS DISTINCT FROM b.routeUrl,
                             a.isActive IS DISTINCT FROM b.isActive,
                             a.temporaryClosures IS DISTINCT FROM b.temporaryClosures][i]) AS diff
      FROM a FULL OUTER JOIN b ON a.brand = b.brand AND a.placeId = b.placeId)
SELECT brand, placeId, CASE WHEN only_b THEN 'added' WHEN only_a THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN only_a OR only_b THEN []::VARCHAR[] ELSE diff END AS changed_fields
FROM j WHERE only_a OR only_b OR len(diff) > 0
