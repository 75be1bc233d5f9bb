-- Distinct reporting devices per hour, every hour of the range, 0 when none.
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM readings),
hours AS (
  SELECT unnest(generate_series(lo - lo % 3600000000, hi - hi % 3600000000, 3600000000)) AS h FROM b),
c AS (
  SELECT epoch_us(datetime) - epoch_us(datetime) % 3600000000 AS h, count(DISTINCT du_id) AS n
  FROM readings, b WHERE epoch_us(datetime) BETWEEN b.lo AND b.hi GROUP BY 1)
SELECT make_timestamp(hours.h) AS time, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM hours LEFT JOIN c ON c.h = hours.h
