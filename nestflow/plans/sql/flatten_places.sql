-- Fully flattened place records: every array but sellingPartners unnested (outer), structs expanded.
SELECT placeId, ensign.id AS ensign_id, ensign.name AS ensign_name, commercialName, branchId, sourceStatus,
       placeType.id AS placeType_id, placeType.longName AS placeType_longName,
       placeType.placeTypeDescription AS placeType_placeTypeDescription,
       sellingPartners, hs.u AS handoverServices,
       geoCoordinates.latitude AS geoCoordinates_latitude, geoCoordinates.longitude AS geoCoordinates_longitude,
       address.streetName AS address_streetName, address.houseNumber AS address_houseNumber,
       address.postalcode AS address_postalcode, address.cityName AS address_cityName,
       address.countryName AS address_countryName, address.countryCode AS address_countryCode,
       moreInfoUrl, routeUrl, isActive,
       oh.u.date AS placeSearchOpeningHours_date, oh.u.opens AS placeSearchOpeningHours_opens,
       oh.u.closes AS placeSearchOpeningHours_closes, oh.u.isToday AS placeSearchOpeningHours_isToday,
       oh.u.isOpenForTheDay AS placeSearchOpeningHours_isOpenForTheDay,
       tc.u."from" AS temporaryClosures_from, tc.u.till AS temporaryClosures_till,
       brand, source_file, pulled_at, ingested_at
FROM place_feed
LEFT JOIN LATERAL (SELECT unnest(handoverServices) AS u) hs ON true
LEFT JOIN LATERAL (SELECT unnest(placeSearchOpeningHours) AS u) oh ON true
LEFT JOIN LATERAL (SELECT unnest(temporaryClosures) AS u) tc ON true
