-- Opening-hours entries that break a consistency rule, first rule broken, repeated rows once.
WITH e AS (
  SELECT placeId, brand, pulled_at, CAST(u.i - 1 AS INTEGER) AS pos, u.e AS e,
         CASE WHEN regexp_matches(u.e.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(u.e.date, '%Y-%m-%d') AS DATE) END AS d
  FROM place_feed, LATERAL (SELECT unnest(placeSearchOpeningHours) AS e, generate_subscripts(placeSearchOpeningHours, 1) AS i) u
  WHERE placeId IS NOT NULL AND u.e IS NOT NULL),
r AS (SELECT *, CASE
    WHEN d IS NULL THEN 'bad_date'
    WHEN (e.opens IS NOT NULL AND (e.opens < 0 OR e.opens > 2400 OR fmod(e.opens, 100) >= 60))
      OR (e.closes IS NOT NULL AND (e.closes < 0 OR e.closes > 2400 OR fmod(e.closes, 100) >= 60)) THEN 'out_of_range'
    WHEN e.opens IS NOT NULL AND e.closes IS NOT NULL AND e.closes <= e.opens THEN 'closes_before_opens'
    WHEN e.isOpenForTheDay AND (e.opens IS NULL OR e.closes IS NULL) THEN 'open_without_hours'
    WHEN e.isOpenForTheDay = false AND (e.opens IS NOT NULL OR e.closes IS NOT NULL) THEN 'closed_with_hours'
    WHEN e.isToday IS DISTINCT FROM (d = CAST(pulled_at AT TIME ZONE 'UTC' AS DATE)) THEN 'today_mismatch' END AS rule
  FROM e)
SELECT DISTINCT placeId, brand, pulled_at, pos, rule FROM r WHERE rule IS NOT NULL
