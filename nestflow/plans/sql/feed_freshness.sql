-- Per known brand and day of the span: files fetched, failed requests, first success, days since success.
WITH p AS (SELECT *, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM feed_pulls
           WHERE brand IN ('clp', 'okay', 'spar', 'dats', 'cogo')),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p),
spine AS (SELECT b.brand, d.day FROM (VALUES ('clp'), ('okay'), ('spar'), ('dats'), ('cogo')) b(brand), days d),
agg AS (SELECT brand, day, count(DISTINCT source_file) FILTER (WHERE http_status = 200) AS successful_files,
               count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failed_requests,
               min(requested_at) FILTER (WHERE http_status = 200) AS first_success_at
        FROM p GROUP BY ALL),
j AS (SELECT s.brand, s.day, coalesce(successful_files, 0) AS successful_files,
             coalesce(failed_requests, 0) AS failed_requests, first_success_at FROM spine s LEFT JOIN agg USING (brand, day))
SELECT brand, day, successful_files, failed_requests, first_success_at,
       CAST(day - max(CASE WHEN successful_files > 0 THEN day END)
            OVER (PARTITION BY brand ORDER BY day ROWS UNBOUNDED PRECEDING) AS INTEGER) AS days_since_success
FROM j
