-- Information and route links of latest records that are missing, insecure, hold blanks or miss the id.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY placeId ORDER BY pulled_at DESC, ingested_at DESC) AS rn FROM place_feed WHERE placeId IS NOT NULL) WHERE rn = 1),
u AS (
  SELECT placeId, 'moreInfoUrl' AS url_field,
    CASE WHEN moreInfoUrl IS NULL OR regexp_replace(moreInfoUrl, '^\s+|\s+$', '', 'g') = '' THEN 'missing'
         WHEN NOT starts_with(lower(moreInfoUrl), 'https://') THEN 'not_https'
         WHEN regexp_matches(moreInfoUrl, '\s') THEN 'has_space'
         WHEN NOT ends_with(moreInfoUrl, '/' || CAST(placeId AS VARCHAR)) THEN 'wrong_place' END AS issue
  FROM latest
  UNION ALL
  SELECT placeId, 'routeUrl',
    CASE WHEN routeUrl IS NULL OR regexp_replace(routeUrl, '^\s+|\s+$', '', 'g') = '' THEN 'missing'
         WHEN NOT starts_with(lower(routeUrl), 'https://') THEN 'not_https'
         WHEN regexp_matches(routeUrl, '\s') THEN 'has_space' END
  FROM latest)
SELECT * FROM u WHERE issue IS NOT NULL
