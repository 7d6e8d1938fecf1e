-- One record per place: every column's last filled value over the whole history, and the province of its postal code.
WITH m AS (SELECT placeId,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': ensign.id}) FILTER (WHERE ensign.id IS NOT NULL), 'v') AS ensign_id,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': ensign.name}) FILTER (WHERE regexp_matches(ensign.name, '\S')), 'v') AS ensign_name,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': commercialName}) FILTER (WHERE regexp_matches(commercialName, '\S')), 'v') AS commercialName,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': branchId}) FILTER (WHERE regexp_matches(branchId, '\S')), 'v') AS branchId,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': sourceStatus}) FILTER (WHERE regexp_matches(sourceStatus, '\S')), 'v') AS sourceStatus,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': placeType.id}) FILTER (WHERE placeType.id IS NOT NULL), 'v') AS placeType_id,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': placeType.longName}) FILTER (WHERE regexp_matches(placeType.longName, '\S')), 'v') AS placeType_longName,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': placeType.placeTypeDescription}) FILTER (WHERE regexp_matches(placeType.placeTypeDescription, '\S')), 'v') AS placeType_placeTypeDescription,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': sellingPartners}) FILTER (WHERE sellingPartners IS NOT NULL), 'v') AS sellingPartners,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': handoverServices}) FILTER (WHERE handoverServices IS NOT NULL), 'v') AS handoverServices,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': geoCoordinates.latitude}) FILTER (WHERE geoCoordinates.latitude IS NOT NULL), 'v') AS geoCoordinates_latitude,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': geoCoordinates.longitude}) FILTER (WHERE geoCoordinates.longitude IS NOT NULL), 'v') AS geoCoordinates_longitude,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': address.streetName}) FILTER (WHERE regexp_matches(address.streetName, '\S')), 'v') AS address_streetName,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': address.houseNumber}) FILTER (WHERE regexp_matches(address.houseNumber, '\S')), 'v') AS address_houseNumber,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': address.postalcode}) FILTER (WHERE regexp_matches(address.postalcode, '\S')), 'v') AS address_postalcode,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': address.cityName}) FILTER (WHERE regexp_matches(address.cityName, '\S')), 'v') AS address_cityName,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': address.countryName}) FILTER (WHERE regexp_matches(address.countryName, '\S')), 'v') AS address_countryName,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': address.countryCode}) FILTER (WHERE regexp_matches(address.countryCode, '\S')), 'v') AS address_countryCode,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': moreInfoUrl}) FILTER (WHERE regexp_matches(moreInfoUrl, '\S')), 'v') AS moreInfoUrl,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': routeUrl}) FILTER (WHERE regexp_matches(routeUrl, '\S')), 'v') AS routeUrl,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': isActive}) FILTER (WHERE isActive IS NOT NULL), 'v') AS isActive,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': temporaryClosures}) FILTER (WHERE temporaryClosures IS NOT NULL), 'v') AS temporaryClosures,
  struct_extract(max({'p': pulled_at, 'i': ingested_at, 'v': brand}) FILTER (WHERE regexp_matches(brand, '\S')), 'v') AS brand,
  max(pulled_at) AS last_seen FROM place_feed WHERE placeId IS NOT NULL GROUP BY placeId),
v AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(address_postalcode, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                     THEN TRY_CAST(regexp_replace(address_postalcode, '^\s+|\s+$', '', 'g') AS HUGEINT) END AS v FROM m)
SELECT * EXCLUDE (v),
  CASE WHEN v BETWEEN 1000 AND 1299 THEN 'Brussels'
       WHEN v BETWEEN 1300 AND 1499 THEN 'Waals-Brabant'
       WHEN v BETWEEN 1500 AND 1999 OR v BETWEEN 3000 AND 3499 THEN 'Vlaams-Brabant'
       WHEN v BETWEEN 2000 AND 2999 THEN 'Antwerpen'
       WHEN v BETWEEN 3500 AND 3999 THEN 'Limburg'
       WHEN v BETWEEN 4000 AND 4999 THEN 'Luik'
       WHEN v BETWEEN 5000 AND 5999 THEN 'Namen'
       WHEN v BETWEEN 6000 AND 6599 OR v BETWEEN 7000 AND 7999 THEN 'Henegouwen'
       WHEN v BETWEEN 6600 AND 6999 THEN 'Luxemburg'
       WHEN v BETWEEN 8000 AND 8999 THEN 'West-Vlaanderen'
       WHEN v BETWEEN 9000 AND 9999 THEN 'Oost-Vlaanderen' END AS province
FROM v
