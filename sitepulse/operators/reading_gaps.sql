-- Gaps longer than 600 s between a device's consecutive readings.
WITH n AS (
  SELECT du_id, datetime, lead(datetime) OVER (PARTITION BY du_id ORDER BY datetime) AS nxt FROM readings)
SELECT du_id, make_timestamp(epoch_us(datetime)) AS gap_start, make_timestamp(epoch_us(nxt)) AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(datetime)) // 1000000 AS BIGINT) AS gap_seconds
FROM n WHERE epoch_us(nxt) - epoch_us(datetime) > 600000000
