-- Per brand and UTC pull day: rows, rows landing over 24 hours late, largest delay in whole seconds.
SELECT brand, CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS pull_date, count(*) AS total_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(pulled_at) > 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(pulled_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM place_feed GROUP BY ALL
