-- Temperature readings per minute of the minute-truncated range, every seen device.
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM readings),
m AS (SELECT lo - lo % 60000000 AS s, hi - hi % 60000000 AS e FROM b),
n AS (
  SELECT du_id, count(*) AS n FROM readings, m
  WHERE epoch_us(datetime) BETWEEN m.s AND m.e AND temperature IS NOT NULL GROUP BY du_id),
d AS (SELECT DISTINCT du_id FROM readings)
SELECT d.du_id, 100.0::DOUBLE * coalesce(n.n, 0) / CAST((m.e - m.s) // 60000000 + 1 AS DOUBLE) AS uptime_percentage
FROM d CROSS JOIN m LEFT JOIN n ON n.du_id = d.du_id
