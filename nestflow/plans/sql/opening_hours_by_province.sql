-- Median opening and closing minutes per province, ISO weekday and place type from latest announced hours.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
p AS (SELECT *, CASE WHEN v BETWEEN 1000 AND 1299 THEN 'Brussels' WHEN v BETWEEN 1300 AND 1499 THEN 'Waals-Brabant' WHEN v BETWEEN 1500 AND 1999 OR v BETWEEN 3000 AND 3499 THEN 'Vlaams-Brabant' WHEN v BETWEEN 2000 AND 2999 THEN 'Antwerpen' WHEN v BETWEEN 3500 AND 3999 THEN 'Limburg' WHEN v BETWEEN 4000 AND 4999 THEN 'Luik' WHEN v BETWEEN 5000 AND 5999 THEN 'Namen' WHEN v BETWEEN 6000 AND 6599 OR v BETWEEN 7000 AND 7999 THEN 'Henegouwen' WHEN v BETWEEN 6600 AND 6999 THEN 'Luxemburg' WHEN v BETWEEN 8000 AND 8999 THEN 'West-Vlaanderen' WHEN v BETWEEN 9000 AND 9999 THEN 'Oost-Vlaanderen' END AS province FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS HUGEINT) END AS v FROM latest)),
e AS (SELECT placeId, province, placeType.longName AS place_type, u.e AS e,
             CASE WHEN regexp_matches(u.e.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(u.e.date, '%Y-%m-%d') AS DATE) END AS d
      FROM p, LATERAL (SELECT unnest(placeSearchOpeningHours) AS e) u),
v AS (SELECT placeId, province, place_type, CAST(isodow(d) AS INTEGER) AS weekday,
             floor(e.opens / 100) * 60 + fmod(e.opens, 100) AS o, floor(e.closes / 100) * 60 + fmod(e.closes, 100) AS c
      FROM e WHERE e.isOpenForTheDay AND d IS NOT NULL AND e.opens IS NOT NULL AND e.closes IS NOT NULL)
SELECT province, weekday, place_type, count(DISTINCT placeId) AS places, count(*) AS entries,
       quantile_disc(o, 0.5) AS median_opens, quantile_disc(c, 0.5) AS median_closes
FROM v GROUP BY ALL
