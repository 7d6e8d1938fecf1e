-- Places under a merged announced closure per province (of the latest row) and day.
WITH c AS (SELECT placeId, CASE WHEN regexp_matches(u.c."from", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(u.c."from", '%Y-%m-%d') AS DATE) END AS f,
                  CASE WHEN regexp_matches(u.c.till, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(u.c.till, '%Y-%m-%d') AS DATE) END AS t
           FROM place_feed, LATERAL (SELECT unnest(temporaryClosures) AS c) u WHERE placeId IS NOT NULL),
d AS (SELECT DISTINCT placeId, f, t FROM c WHERE f IS NOT NULL AND t IS NOT NULL AND f <= t),
s AS (SELECT *, CASE WHEN max(t) OVER w IS NULL OR f > max(t) OVER w + 1 THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY placeId ORDER BY f, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (SELECT *, sum(st) OVER (PARTITION BY placeId ORDER BY f, t ROWS UNBOUNDED PRECEDING) AS grp FROM s),
m AS (SELECT placeId, min(f) AS cf, max(t) AS ct FROM g GROUP BY placeId, grp),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
prov AS (SELECT placeId, CASE WHEN v BETWEEN 1000 AND 1299 THEN 'Brussels' WHEN v BETWEEN 1300 AND 1499 THEN 'Waals-Brabant' WHEN v BETWEEN 1500 AND 1999 OR v BETWEEN 3000 AND 3499 THEN 'Vlaams-Brabant' WHEN v BETWEEN 2000 AND 2999 THEN 'Antwerpen' WHEN v BETWEEN 3500 AND 3999 THEN 'Limburg' WHEN v BETWEEN 4000 AND 4999 THEN 'Luik' WHEN v BETWEEN 5000 AND 5999 THEN 'Namen' WHEN v BETWEEN 6000 AND 6599 OR v BETWEEN 7000 AND 7999 THEN 'Henegouwen' WHEN v BETWEEN 6600 AND 6999 THEN 'Luxemburg' WHEN v BETWEEN 8000 AND 8999 THEN 'West-Vlaanderen' WHEN v BETWEEN 9000 AND 9999 THEN 'Oost-Vlaanderen' END AS province FROM (SELECT placeId, CASE WHEN regexp_matches(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS HUGEINT) END AS v FROM latest)),
days AS (SELECT placeId, CAST(unnest(generate_series(cf, ct, INTERVAL 1 DAY)) AS DATE) AS day FROM m)
SELECT province, day, count(*) AS closed_places FROM days JOIN prov USING (placeId) GROUP BY ALL
