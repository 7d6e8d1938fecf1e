-- Services of pulls from 2026-09-01 indexed with the vocabulary fitted on earlier pulls.
WITH rows AS (
  SELECT placeId, brand, pulled_at, hs.u AS handoverServices
  FROM place_feed
  LEFT JOIN LATERAL (SELECT unnest(handoverServices) AS u) hs ON true
  LEFT JOIN LATERAL (SELECT unnest(temporaryClosures) AS u) tc ON true),
old AS (SELECT * FROM rows WHERE pulled_at < TIMESTAMPTZ '2026-09-01 00:00:00+00'),
vocab AS (SELECT label, CAST(row_number() OVER (ORDER BY frequency DESC, label COLLATE "binary") - 1 AS INTEGER) AS idx
          FROM (SELECT handoverServices AS label, count(*) AS frequency FROM old WHERE handoverServices IS NOT NULL GROUP BY 1))
SELECT r.placeId, r.brand, r.pulled_at, r.handoverServices,
       CAST(coalesce(v.idx, (SELECT count(*) FROM vocab)) AS INTEGER) AS handoverServices_index
FROM rows r LEFT JOIN vocab v ON r.handoverServices = v.label
WHERE r.pulled_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00'
