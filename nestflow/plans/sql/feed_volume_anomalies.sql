-- Rows and places per brand and pull day against the brand's previous 7 pull days, flagged beyond 30%.
WITH d AS (SELECT brand, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS pull_date, count(*) AS rows,
                  count(DISTINCT placeId) AS places FROM place_feed GROUP BY ALL),
w AS (SELECT *, avg(rows) OVER x AS trailing_rows, avg(places) OVER x AS trailing_places
      FROM d WINDOW x AS (PARTITION BY brand ORDER BY pull_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT brand, pull_date, rows, places, trailing_rows, trailing_places,
       rows / trailing_rows AS rows_ratio, places / trailing_places AS places_ratio,
       coalesce(abs(rows / trailing_rows - 1) > 0.3 OR abs(places / trailing_places - 1) > 0.3, false) AS anomaly
FROM w
