-- One row per opening-hours entry with its 0-based position; NULL or empty arrays give one NULL row.
SELECT placeId, brand, pulled_at, CAST(oh.i - 1 AS INTEGER) AS pos, oh.e AS entry
FROM place_feed
LEFT JOIN LATERAL (SELECT unnest(placeSearchOpeningHours) AS e, generate_subscripts(placeSearchOpeningHours, 1) AS i) oh ON true
