-- Days between the first pull listing a closure and its start, per announcement.
WITH c AS (SELECT placeId, brand, pulled_at, CASE WHEN regexp_matches(u.c."from", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(u.c."from", '%Y-%m-%d') AS DATE) END AS f, CASE WHEN regexp_matches(u.c.till, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(u.c.till, '%Y-%m-%d') AS DATE) END AS t FROM place_feed, LATERAL (SELECT unnest(temporaryClosures) AS c) u WHERE placeId IS NOT NULL),
v AS (SELECT * FROM c WHERE f IS NOT NULL AND t IS NOT NULL AND f <= t)
SELECT arg_min(brand, (pulled_at, brand)) AS brand, placeId, f AS closed_from, t AS closed_till,
       CAST(min(pulled_at) AT TIME ZONE 'UTC' AS DATE) AS first_listed,
       CAST(f - CAST(min(pulled_at) AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lead_days
FROM v GROUP BY placeId, f, t
