-- Rows per exact minute of [start, end) for every seen device.
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM readings),
n AS (
  SELECT du_id, count(*) AS n FROM readings, b
  WHERE epoch_us(datetime) >= b.lo AND epoch_us(datetime) < b.hi GROUP BY du_id),
d AS (SELECT DISTINCT du_id FROM readings)
SELECT d.du_id, CAST(coalesce(n.n, 0) AS BIGINT) AS up_minutes,
       (b.hi - b.lo) / 60000000.0::DOUBLE AS total_minutes,
       CASE WHEN b.hi = b.lo THEN 0.0::DOUBLE
            ELSE 100.0::DOUBLE * coalesce(n.n, 0) / ((b.hi - b.lo) / 60000000.0::DOUBLE) END AS uptime_percentage
FROM d CROSS JOIN b LEFT JOIN n ON n.du_id = d.du_id
