-- First and last sighting per place in the brand that listed it last, pulls present, and the brand's pulls missed in between.
WITH f AS (SELECT placeId, brand, pulled_at, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS d
           FROM place_feed WHERE placeId IS NOT NULL),
bd AS (SELECT DISTINCT brand, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS d FROM place_feed),
p AS (SELECT placeId, brand, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen,
             count(DISTINCT d) AS pulls_present, min(d) AS d1, max(d) AS d2 FROM f GROUP BY ALL)
SELECT placeId, p.brand, first_seen, last_seen, CAST(pulls_present AS INTEGER) AS pulls_present,
       CAST((SELECT count(*) FROM bd WHERE bd.brand IS NOT DISTINCT FROM p.brand AND bd.d BETWEEN p.d1 AND p.d2) - pulls_present
            AS INTEGER) AS pulls_missed
FROM p QUALIFY row_number() OVER (PARTITION BY placeId ORDER BY last_seen DESC, p.brand DESC) = 1
