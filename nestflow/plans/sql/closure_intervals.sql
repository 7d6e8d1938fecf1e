-- Announced closures per place merged into disjoint intervals (touching days merge).
WITH c AS (SELECT placeId, brand, pulled_at, CASE WHEN regexp_matches(u.c."from", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(u.c."from", '%Y-%m-%d') AS DATE) END AS f, CASE WHEN regexp_matches(u.c.till, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(u.c.till, '%Y-%m-%d') AS DATE) END AS t FROM place_feed, LATERAL (SELECT unnest(temporaryClosures) AS c) u WHERE placeId IS NOT NULL),
v AS (SELECT * FROM c WHERE f IS NOT NULL AND t IS NOT NULL AND f <= t),
d AS (SELECT DISTINCT placeId, f, t FROM v),
s AS (SELECT *, CASE WHEN max(t) OVER (PARTITION BY placeId ORDER BY f, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                       OR f > max(t) OVER (PARTITION BY placeId ORDER BY f, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1
                     THEN 1 ELSE 0 END AS st FROM d),
g AS (SELECT *, sum(st) OVER (PARTITION BY placeId ORDER BY f, t ROWS UNBOUNDED PRECEDING) AS grp FROM s)
SELECT placeId, min(f) AS closed_from, max(t) AS closed_till, count(*) AS n_announcements FROM g GROUP BY placeId, grp
