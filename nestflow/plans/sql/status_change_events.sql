-- Changes of cleaned status or active flag between consecutive pull rows of a place.
WITH f AS (SELECT *, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS d FROM place_feed WHERE placeId IS NOT NULL),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY placeId, brand, d
                                                  ORDER BY ingested_at DESC, pulled_at DESC) AS rn FROM f)
      WHERE rn = 1),
s AS (SELECT placeId, brand, pulled_at, upper(trim(sourceStatus)) AS status, isActive,
             lag(upper(trim(sourceStatus))) OVER w AS from_status, lag(isActive) OVER w AS from_active,
             row_number() OVER w AS n
      FROM r WINDOW w AS (PARTITION BY placeId ORDER BY pulled_at))
SELECT placeId, brand, pulled_at AS changed_at, from_status, status AS to_status, from_active, isActive AS to_active
FROM s WHERE n > 1 AND (status IS DISTINCT FROM from_status OR isActive IS DISTINCT FROM from_active)
