-- The address struct replaced in place by its six fields.
SELECT placeId, ensign, commercialName, branchId, sourceStatus, placeType, sellingPartners, handoverServices,
       geoCoordinates, address.streetName AS address_streetName, address.houseNumber AS address_houseNumber,
       address.postalcode AS address_postalcode, address.cityName AS address_cityName,
       address.countryName AS address_countryName, address.countryCode AS address_countryCode,
       moreInfoUrl, routeUrl, isActive, placeSearchOpeningHours, temporaryClosures, brand, source_file, pulled_at, ingested_at
FROM place_feed
