-- Distinct places per province of each row's postal code; unmatched codes form the NULL group.
WITH v AS (
  SELECT placeId,
         CASE WHEN regexp_matches(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS HUGEINT) END AS value
  FROM place_feed),
p AS (
  SELECT placeId,
    CASE WHEN value BETWEEN 1000 AND 1299 THEN 'Brussels'
         WHEN value BETWEEN 1300 AND 1499 THEN 'Waals-Brabant'
         WHEN value BETWEEN 1500 AND 1999 OR value BETWEEN 3000 AND 3499 THEN 'Vlaams-Brabant'
         WHEN value BETWEEN 2000 AND 2999 THEN 'Antwerpen'
         WHEN value BETWEEN 3500 AND 3999 THEN 'Limburg'
         WHEN value BETWEEN 4000 AND 4999 THEN 'Luik'
         WHEN value BETWEEN 5000 AND 5999 THEN 'Namen'
         WHEN value BETWEEN 6000 AND 6599 OR value BETWEEN 7000 AND 7999 THEN 'Henegouwen'
         WHEN value BETWEEN 6600 AND 6999 THEN 'Luxemburg'
         WHEN value BETWEEN 8000 AND 8999 THEN 'West-Vlaanderen'
         WHEN value BETWEEN 9000 AND 9999 THEN 'Oost-Vlaanderen' END AS province
  FROM v)
SELECT province, count(DISTINCT placeId) AS places FROM p GROUP BY province
