-- Per brand and field, the share of rows where the field (or its struct) is NULL.
WITH u AS (
  UNPIVOT (SELECT brand,
    count(*) FILTER (WHERE placeId IS NULL) AS "placeId",
    count(*) FILTER (WHERE ensign IS NULL) AS "ensign",
    count(*) FILTER (WHERE ensign.id IS NULL) AS "ensign.id",
    count(*) FILTER (WHERE ensign.name IS NULL) AS "ensign.name",
    count(*) FILTER (WHERE commercialName IS NULL) AS "commercialName",
    count(*) FILTER (WHERE branchId IS NULL) AS "branchId",
    count(*) FILTER (WHERE sourceStatus IS NULL) AS "sourceStatus",
    count(*) FILTER (WHERE placeType IS NULL) AS "placeType",
    count(*) FILTER (WHERE placeType.id IS NULL) AS "placeType.id",
    count(*) FILTER (WHERE placeType.longName IS NULL) AS "placeType.longName",
    count(*) FILTER (WHERE placeType.placeTypeDescription IS NULL) AS "placeType.placeTypeDescription",
    count(*) FILTER (WHERE sellingPartners IS NULL) AS "sellingPartners",
    count(*) FILTER (WHERE handoverServices IS NULL) AS "handoverServices",
    count(*) FILTER (WHERE geoCoordinates IS NULL) AS "geoCoordinates",
    count(*) FILTER (WHERE geoCoordinates.latitude IS NULL) AS "geoCoordinates.latitude",
    count(*) FILTER (WHERE geoCoordinates.longitude IS NULL) AS "geoCoordinates.longitude",
    count(*) FILTER (WHERE address IS NULL) AS "address",
    count(*) FILTER (WHERE address.streetName IS NULL) AS "address.streetName",
    count(*) FILTER (WHERE address.houseNumber IS NULL) AS "address.houseNumber",
    count(*) FILTER (WHERE address.postalcode IS NULL) AS "address.postalcode",
    count(*) FILTER (WHERE address.cityName IS NULL) AS "address.cityName",
    count(*) FILTER (WHERE address.countryName IS NULL) AS "address.countryName",
    count(*) FILTER (WHERE address.countryCode IS NULL) AS "address.countryCode",
    count(*) FILTER (WHERE moreInfoUrl IS NULL) AS "moreInfoUrl",
    count(*) FILTER (WHERE routeUrl IS NULL) AS "routeUrl",
    count(*) FILTER (WHERE isActive IS NULL) AS "isActive",
    count(*) FILTER (WHERE placeSearchOpeningHours IS NULL) AS "placeSearchOpeningHours",
    count(*) FILTER (WHERE temporaryClosures IS NULL) AS "temporaryClosures",
    count(*) AS total_rows_
  FROM place_feed GROUP BY brand) ON COLUMNS(* EXCLUDE (brand, total_rows_)) INTO NAME field VALUE nulls)
SELECT brand, field, total_rows_ AS rows, nulls, nulls / total_rows_ AS null_share FROM u
