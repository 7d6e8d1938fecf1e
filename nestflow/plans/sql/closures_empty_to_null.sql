-- The records with an empty temporaryClosures array turned into NULL.
SELECT * REPLACE (CASE WHEN len(temporaryClosures) > 0 THEN temporaryClosures END AS temporaryClosures) FROM place_feed
