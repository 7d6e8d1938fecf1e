-- The opening hours last announced for each day of a place, overruled by closures that the same announcement lists.
WITH r AS (SELECT row_number() OVER () AS rid, placeId, brand, pulled_at, ingested_at, placeSearchOpeningHours AS h, temporaryClosures AS tc
           FROM place_feed WHERE placeId IS NOT NULL),
e AS (SELECT r.*, i, h[i] AS x, CASE WHEN regexp_matches(h[i]."date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(h[i]."date", '%Y-%m-%d') AS DATE) END AS day
      FROM r, LATERAL (SELECT unnest(range(1, len(h) + 1)) AS i) u),
l AS (SELECT *, row_number() OVER (PARTITION BY placeId, day ORDER BY pulled_at DESC, ingested_at DESC, i) AS k FROM e WHERE day IS NOT NULL),
c AS (SELECT DISTINCT l.rid, l.day FROM l, LATERAL (SELECT unnest(l.tc) AS c) u
      WHERE k = 1 AND regexp_matches(u.c."from", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND regexp_matches(u.c.till, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        AND day BETWEEN CAST(try_strptime(u.c."from", '%Y-%m-%d') AS DATE) AND CAST(try_strptime(u.c.till, '%Y-%m-%d') AS DATE)),
s AS (SELECT l.*, CASE WHEN c.rid IS NOT NULL THEN 'temporarily_closed' WHEN x.isOpenForTheDay THEN 'open'
                       WHEN NOT x.isOpenForTheDay THEN 'closed' ELSE 'unknown' END AS state
      FROM l LEFT JOIN c ON l.rid = c.rid AND l.day = c.day WHERE k = 1)
SELECT placeId, day, brand, state, CASE WHEN state = 'open' THEN x.opens END AS opens, CASE WHEN state = 'open' THEN x.closes END AS closes FROM s
