-- Longest periods in which at least 80 % of the registered devices ran at once; a device runs between readings at most 120 s apart.
WITH r AS (SELECT du_id, epoch_us(datetime) AS us FROM readings WHERE du_id IN (SELECT du_id FROM antennas)),
n AS (SELECT us, lead(us) OVER (PARTITION BY du_id ORDER BY us) AS nxt FROM r),
runs AS (SELECT * FROM n WHERE nxt - us <= 120000000),
t AS (SELECT DISTINCT unnest([us, nxt]) AS us FROM runs),
seg AS (SELECT us, lead(us) OVER (ORDER BY us) AS nxt FROM t),
c AS (SELECT s.us, s.nxt, count(*) AS n FROM seg s JOIN runs r ON r.us <= s.us AND r.nxt >= s.nxt GROUP BY ALL),
live AS (SELECT * FROM c WHERE 100 * n >= 80 * (SELECT count(*) FROM antennas)),
marked AS (SELECT *, CASE WHEN lag(nxt) OVER (ORDER BY us) = us THEN 0 ELSE 1 END AS fresh FROM live),
grouped AS (SELECT *, sum(fresh) OVER (ORDER BY us) AS g FROM marked)
SELECT make_timestamp(min(us)) AS period_start, make_timestamp(max(nxt)) AS period_end, (max(nxt) - min(us)) / 1000000.0 AS seconds,
       min(n) AS min_devices, max(n) AS max_devices, sum((nxt - us) * n) / 1000000.0 AS device_seconds
FROM grouped GROUP BY g
