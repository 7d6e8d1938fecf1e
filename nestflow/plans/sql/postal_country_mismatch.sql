-- Latest records whose postal code is missing, malformed for Belgium, or Belgian-looking abroad.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
c AS (SELECT placeId, address.postalcode AS postalcode, address.countryCode AS countryCode,
             upper(regexp_replace(address.countryCode, '^\s+|\s+$', '', 'g')) AS cc,
             regexp_replace(address.postalcode, '^\s+|\s+$', '', 'g') AS code FROM latest),
i AS (SELECT *, CASE WHEN code IS NULL OR code = '' THEN 'missing_code'
                     WHEN cc IS NOT DISTINCT FROM 'BE' AND NOT regexp_matches(code, '^[1-9][0-9]{3}$') THEN 'bad_belgian_code'
                     WHEN cc IS DISTINCT FROM 'BE' AND regexp_matches(code, '^[1-9][0-9]{3}$') THEN 'foreign_code_in_be_range'
                END AS issue FROM c)
SELECT placeId, postalcode, countryCode, issue FROM i WHERE issue IS NOT NULL
