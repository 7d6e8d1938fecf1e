-- Latest row of every non-NULL place: greatest pulled_at, then ingested_at.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn
  FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1
