-- Five-minute bins with a temperature, as a capped share of the range's minutes + 1.
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM readings),
m AS (SELECT lo, hi, ((hi - hi % 60000000) - (lo - lo % 60000000)) // 60000000 AS m FROM b),
bins AS (
  SELECT du_id, count(DISTINCT epoch_us(datetime) // 300000000) AS nb
  FROM readings, m
  WHERE epoch_us(datetime) BETWEEN m.lo AND m.hi AND temperature IS NOT NULL
  GROUP BY du_id)
SELECT CAST(a.du_id AS BIGINT) AS du_id,
       100.0::DOUBLE * least(coalesce(bins.nb, 0) * 5, m.m + 1) / CAST(m.m + 1 AS DOUBLE) AS uptime_percentage
FROM antennas a CROSS JOIN m LEFT JOIN bins ON bins.du_id = a.du_id
