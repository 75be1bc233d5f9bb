-- Seconds to the same device's next reading, 0 for its last.
SELECT make_timestamp(epoch_us(datetime)) AS date, du_id AS du,
       CAST(coalesce(CAST(epoch_us(lead(datetime) OVER (PARTITION BY du_id ORDER BY datetime)) - epoch_us(datetime) AS DECIMAL(20,0)) / 1000000, 0) AS DECIMAL(20,6)) AS uptime_seconds
FROM readings
