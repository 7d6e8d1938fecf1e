-- Places whose latest records share a normalised street address with another place.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
k AS (SELECT placeId, brand,
        lower(regexp_replace(regexp_replace(nfc_normalize(address.streetName), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS s,
        upper(regexp_replace(address.houseNumber, '\s+', '', 'g')) AS h,
        regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS p FROM latest),
keyed AS (SELECT placeId, brand, s || '|' || h || '|' || p AS address_key FROM k
          WHERE s IS NOT NULL AND s <> '' AND h IS NOT NULL AND h <> '' AND p IS NOT NULL AND p <> ''),
g AS (SELECT address_key, count(DISTINCT placeId) AS group_size FROM keyed GROUP BY ALL HAVING count(DISTINCT placeId) >= 2)
SELECT address_key, placeId, brand, group_size FROM keyed JOIN g USING (address_key)
