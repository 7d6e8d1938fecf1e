-- The 10 places with most rows, their share of all rows and rows per distinct pull day.
WITH p AS (
  SELECT placeId, count(*) AS rows, count(DISTINCT CAST(pulled_at AT TIME ZONE 'UTC' AS DATE)) AS days
  FROM place_feed WHERE placeId IS NOT NULL GROUP BY placeId)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, placeId) AS INTEGER) AS rank, placeId, rows,
       rows / (SELECT count(*) FROM place_feed) AS share, rows / days AS rows_per_pull
FROM p ORDER BY rows DESC, placeId LIMIT 10
