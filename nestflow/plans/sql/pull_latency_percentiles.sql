-- Per known brand and day: requests, failures, nearest-rank p50/p95 duration, bytes of successful requests.
WITH p AS (SELECT *, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM feed_pulls
           WHERE brand IN ('clp', 'okay', 'spar', 'dats', 'cogo')),
r AS (SELECT *, row_number() OVER (PARTITION BY brand, day ORDER BY duration_ms) AS rn,
             count(duration_ms) OVER (PARTITION BY brand, day) AS n FROM p WHERE duration_ms IS NOT NULL),
q AS (SELECT brand, day, max(CASE WHEN rn = ceil(0.5 * n) THEN duration_ms END) AS p50_ms,
             max(CASE WHEN rn = ceil(0.95 * n) THEN duration_ms END) AS p95_ms FROM r GROUP BY ALL),
a AS (SELECT brand, day, count(*) AS requests, count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failures,
             CAST(coalesce(sum(byte_size) FILTER (WHERE http_status = 200), 0) AS BIGINT) AS bytes FROM p GROUP BY ALL)
SELECT a.brand, a.day, requests, failures, CAST(p50_ms AS INTEGER) AS p50_ms, CAST(p95_ms AS INTEGER) AS p95_ms, bytes
FROM a LEFT JOIN q USING (brand, day)
