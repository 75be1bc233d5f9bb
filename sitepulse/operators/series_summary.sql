-- Per-device minimum, maximum, mean and last non-NULL value of the temperature series.
WITH series AS (
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM readings),
w AS (
  SELECT lo, hi,
         CASE WHEN hi - lo <= 48 * 3600000000 THEN 60000000
              WHEN hi - lo <= 4 * 86400000000 THEN 300000000
              WHEN hi - lo <= 8 * 86400000000 THEN 600000000
              WHEN hi - lo <= 15 * 86400000000 THEN 1800000000
              ELSE 3600000000 END AS w
  FROM b),
r AS (
  SELECT du_id, temperature AS v, epoch_us(datetime) - epoch_us(datetime) % w.w AS bucket,
         epoch_us(datetime) BETWEEN w.lo AND w.hi AS in_range
  FROM readings, w),
buckets AS (SELECT DISTINCT bucket FROM r WHERE in_range),
vals AS (SELECT bucket, du_id, avg(v) AS m FROM r GROUP BY bucket, du_id)
SELECT make_timestamp(k.bucket) AS time, CAST(a.du_id AS BIGINT) AS du_id,
       CAST(round(CAST(printf('%.15g', v.m) AS DECIMAL(38,18)), 2) AS DOUBLE) AS temperature
FROM buckets k CROSS JOIN antennas a
LEFT JOIN vals v ON v.bucket = k.bucket AND v.du_id = a.du_id
)
SELECT du_id, min(temperature) AS min_value, max(temperature) AS max_value, avg(temperature) AS mean_value,
       arg_max(temperature, time) FILTER (WHERE temperature IS NOT NULL) AS last_value
FROM series GROUP BY du_id
