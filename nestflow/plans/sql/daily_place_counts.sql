-- Per brand and UTC pull day: rows, places, active places, NULL ids and repeated rows.
WITH f AS (SELECT *, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS pull_date FROM place_feed),
d AS (SELECT brand, pull_date, count(*) AS n FROM (
        SELECT DISTINCT placeId, ensign, commercialName, branchId, sourceStatus, placeType, sellingPartners,
               handoverServices, geoCoordinates, address, moreInfoUrl, routeUrl, isActive, placeSearchOpeningHours,
               temporaryClosures, brand, source_file, pulled_at, pull_date FROM f) GROUP BY ALL)
SELECT f.brand, f.pull_date, count(*) AS rows, count(DISTINCT placeId) AS places,
       count(DISTINCT CASE WHEN isActive THEN placeId END) AS active_places,
       count(*) FILTER (WHERE placeId IS NULL) AS null_ids,
       count(*) - any_value(d.n) AS repeated_rows
FROM f JOIN d USING (brand, pull_date) GROUP BY f.brand, f.pull_date
