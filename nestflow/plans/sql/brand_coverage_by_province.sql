-- Active latest places per province and brand, with the brand's share of the province.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
p AS (SELECT brand, CASE WHEN v BETWEEN 1000 AND 1299 THEN 'Brussels' WHEN v BETWEEN 1300 AND 1499 THEN 'Waals-Brabant' WHEN v BETWEEN 1500 AND 1999 OR v BETWEEN 3000 AND 3499 THEN 'Vlaams-Brabant' WHEN v BETWEEN 2000 AND 2999 THEN 'Antwerpen' WHEN v BETWEEN 3500 AND 3999 THEN 'Limburg' WHEN v BETWEEN 4000 AND 4999 THEN 'Luik' WHEN v BETWEEN 5000 AND 5999 THEN 'Namen' WHEN v BETWEEN 6000 AND 6599 OR v BETWEEN 7000 AND 7999 THEN 'Henegouwen' WHEN v BETWEEN 6600 AND 6999 THEN 'Luxemburg' WHEN v BETWEEN 8000 AND 8999 THEN 'West-Vlaanderen' WHEN v BETWEEN 9000 AND 9999 THEN 'Oost-Vlaanderen' END AS province FROM (SELECT brand, CASE WHEN regexp_matches(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS HUGEINT) END AS v FROM latest WHERE isActive)),
c AS (SELECT province, brand, count(*) AS active_places FROM p GROUP BY ALL)
SELECT province, brand, active_places, active_places / sum(active_places) OVER (PARTITION BY province) AS share FROM c
