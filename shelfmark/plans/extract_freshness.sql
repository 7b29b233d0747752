SELECT extracted_at, count(*) AS rows,
       count(*) FILTER (WHERE updated_at <= extracted_at - INTERVAL 1 HOUR) AS late_rows,
       CAST(max(floor(epoch_us(extracted_at - updated_at) / 60000000.0)) AS BIGINT) AS max_lag_minutes
FROM rent_feed GROUP BY extracted_at
