-- The records without their opening hours.
SELECT * EXCLUDE (placeSearchOpeningHours) FROM place_feed
