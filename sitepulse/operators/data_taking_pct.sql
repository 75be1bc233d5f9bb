-- Reading times with a temperature per minute of range, capped at 100; NULL for M = 0.
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM readings),
m AS (SELECT lo, hi, ((hi - hi % 60000000) - (lo - lo % 60000000)) // 60000000 AS m FROM b),
n AS (
  SELECT du_id, count(DISTINCT datetime) AS n
  FROM readings, m
  WHERE epoch_us(datetime) BETWEEN m.lo AND m.hi AND temperature IS NOT NULL
  GROUP BY du_id)
SELECT CAST(a.du_id AS BIGINT) AS du_id,
       CASE WHEN m.m = 0 THEN NULL
            ELSE 100.0::DOUBLE * least(coalesce(n.n, 0), m.m) / CAST(m.m AS DOUBLE) END AS uptime_percentage
FROM antennas a CROSS JOIN m LEFT JOIN n ON n.du_id = a.du_id
