-- Open days and opening minutes over the first seven entries of each latest record.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
e AS (SELECT placeId, u.e AS e FROM latest, LATERAL (SELECT unnest(placeSearchOpeningHours[1:7]) AS e) u)
SELECT l.placeId, l.brand, coalesce(len(l.placeSearchOpeningHours) > 0, false) AS has_hours,
       CAST(coalesce((SELECT count(*) FILTER (WHERE e.e.isOpenForTheDay) FROM e WHERE e.placeId = l.placeId), 0) AS INTEGER) AS open_days,
       CAST(coalesce((SELECT sum(CASE WHEN e.e.closes > e.e.opens
                                      THEN (floor(e.e.closes / 100) * 60 + fmod(e.e.closes, 100))
                                         - (floor(e.e.opens / 100) * 60 + fmod(e.e.opens, 100)) ELSE 0 END)
                      FROM e WHERE e.placeId = l.placeId), 0) AS BIGINT) AS open_minutes
FROM latest l
