-- One row per handover service, in place; NULL or empty arrays give one NULL row.
SELECT place_feed.* REPLACE (hs.u AS handoverServices)
FROM place_feed LEFT JOIN LATERAL (SELECT unnest(handoverServices) AS u) hs ON true
