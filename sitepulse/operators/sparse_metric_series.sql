-- Older series: mean temperature per bucket and device over in-range rows only.
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM readings),
w AS (
  SELECT lo, hi,
         CASE WHEN hi - lo <= 6 * 3600000000 THEN 60000000
              WHEN hi - lo <= 24 * 3600000000 THEN 300000000
              WHEN hi - lo <= 7 * 86400000000 THEN 600000000
              WHEN hi - lo <= 15 * 86400000000 THEN 1800000000
              ELSE 3600000000 END AS w
  FROM b)
SELECT make_timestamp(epoch_us(datetime) - epoch_us(datetime) % w.w) AS time, du_id,
       avg(temperature) AS temperature
FROM readings, w
WHERE epoch_us(datetime) BETWEEN w.lo AND w.hi
GROUP BY 1, 2
