-- Per registered device: position, last contact, latest temperature and voltage, and the
-- data-taking percentage of the last 24 hours with its band.
WITH t AS (SELECT epoch_us(max(datetime)) AS hi, epoch_us(max(datetime)) - 86400000000 AS lo FROM readings),
m AS (SELECT lo, hi, ((hi - hi % 60000000) - (lo - lo % 60000000)) // 60000000 AS m FROM t),
n AS (
  SELECT du_id, count(DISTINCT datetime) AS n FROM readings, m
  WHERE epoch_us(datetime) BETWEEN m.lo AND m.hi AND temperature IS NOT NULL GROUP BY du_id),
last AS (
  SELECT du_id, max(datetime) AS last_seen,
         arg_max(temperature, datetime) FILTER (WHERE temperature IS NOT NULL) AS last_temperature,
         arg_max(voltage, datetime) FILTER (WHERE voltage IS NOT NULL) AS last_voltage
  FROM readings GROUP BY du_id),
p AS (
  SELECT CAST(a.du_id AS BIGINT) AS du_id, a.longitude, a.latitude,
         make_timestamp(epoch_us(l.last_seen)) AS last_seen, l.last_temperature, l.last_voltage,
         CASE WHEN m.m = 0 THEN NULL
              ELSE 100.0::DOUBLE * least(coalesce(n.n, 0), m.m) / CAST(m.m AS DOUBLE) END AS pct_24h
  FROM antennas a CROSS JOIN m LEFT JOIN n ON n.du_id = a.du_id LEFT JOIN last l ON l.du_id = a.du_id)
SELECT *, CASE WHEN pct_24h IS NULL THEN NULL
               ELSE CAST((pct_24h >= 50)::INT + (pct_24h >= 80)::INT AS INTEGER) END AS band
FROM p
