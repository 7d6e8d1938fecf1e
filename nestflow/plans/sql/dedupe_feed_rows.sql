-- One row per record ignoring ingested_at, with the earliest landing.
SELECT placeId, ensign, commercialName, branchId, sourceStatus, placeType, sellingPartners, handoverServices,
       geoCoordinates, address, moreInfoUrl, routeUrl, isActive, placeSearchOpeningHours, temporaryClosures,
       brand, source_file, pulled_at, min(ingested_at) AS ingested_at
FROM place_feed GROUP BY ALL
