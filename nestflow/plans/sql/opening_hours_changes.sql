-- Per place and weekday, pulls whose hours for their own date differ from the previous such pull.
WITH f AS (SELECT *, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS pull_date FROM place_feed WHERE placeId IS NOT NULL),
pr AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId, brand, pull_date ORDER BY ingested_at DESC, pulled_at DESC) AS rn FROM f) WHERE rn = 1),
d AS (SELECT placeId, brand, pull_date, pulled_at,
             list_filter(placeSearchOpeningHours, lambda e: e.date = strftime(pull_date, '%Y-%m-%d'))[1] AS e FROM pr),
w AS (SELECT placeId, pull_date, pulled_at, CAST(isodow(pull_date) AS INTEGER) AS weekday, e.opens AS opens, e.closes AS closes
      FROM d WHERE e IS NOT NULL QUALIFY row_number() OVER (PARTITION BY placeId, pull_date ORDER BY pulled_at DESC, brand DESC) = 1),
l AS (SELECT *, lag(opens) OVER x AS old_opens, lag(closes) OVER x AS old_closes, row_number() OVER x AS n
      FROM w WINDOW x AS (PARTITION BY placeId, weekday ORDER BY pull_date, pulled_at))
SELECT placeId, weekday, pull_date AS changed_on, old_opens, old_closes, opens AS new_opens, closes AS new_closes
FROM l WHERE n > 1 AND (opens IS DISTINCT FROM old_opens OR closes IS DISTINCT FROM old_closes)
