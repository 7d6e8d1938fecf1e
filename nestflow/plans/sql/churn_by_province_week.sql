-- Places first seen after their brand's first pull (openings) and last seen before its last pull
-- (disappearances), per province of the latest row and ISO week.
WITH f AS (SELECT *, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS d FROM place_feed WHERE placeId IS NOT NULL),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
life AS (SELECT placeId, brand, min(d) AS first_d, max(d) AS last_d FROM f GROUP BY placeId, brand
         QUALIFY row_number() OVER (PARTITION BY placeId ORDER BY max(pulled_at) DESC, brand DESC) = 1),
span AS (SELECT brand, min(d) AS b_first, max(d) AS b_last FROM f GROUP BY brand),
prov AS (SELECT placeId, CASE WHEN v BETWEEN 1000 AND 1299 THEN 'Brussels' WHEN v BETWEEN 1300 AND 1499 THEN 'Waals-Brabant' WHEN v BETWEEN 1500 AND 1999 OR v BETWEEN 3000 AND 3499 THEN 'Vlaams-Brabant' WHEN v BETWEEN 2000 AND 2999 THEN 'Antwerpen' WHEN v BETWEEN 3500 AND 3999 THEN 'Limburg' WHEN v BETWEEN 4000 AND 4999 THEN 'Luik' WHEN v BETWEEN 5000 AND 5999 THEN 'Namen' WHEN v BETWEEN 6000 AND 6599 OR v BETWEEN 7000 AND 7999 THEN 'Henegouwen' WHEN v BETWEEN 6600 AND 6999 THEN 'Luxemburg' WHEN v BETWEEN 8000 AND 8999 THEN 'West-Vlaanderen' WHEN v BETWEEN 9000 AND 9999 THEN 'Oost-Vlaanderen' END AS province FROM (SELECT placeId, CASE WHEN regexp_matches(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS HUGEINT) END AS v FROM latest)),
x AS (SELECT * FROM life JOIN span USING (brand) JOIN prov USING (placeId)),
ev AS (SELECT province, CAST(first_d - CAST(isodow(first_d) - 1 AS INTEGER) AS DATE) AS week, 1 AS o, 0 AS g FROM x WHERE first_d > b_first
       UNION ALL
       SELECT province, CAST(last_d - CAST(isodow(last_d) - 1 AS INTEGER) AS DATE), 0, 1 FROM x WHERE last_d < b_last)
SELECT province, week, CAST(sum(o) AS BIGINT) AS openings, CAST(sum(g) AS BIGINT) AS disappearances FROM ev GROUP BY ALL
