-- Per registered device and UTC day: median over the hours of its mean temperature less the median of its five nearest
-- devices' means (great-circle distance to the millimetre over all pairs, ties by smaller du_id), and the hours counted.
WITH p AS (
  SELECT a.du_id, b.du_id AS other,
         round(2 * 6371000.0 * asin(sqrt(least(1.0,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude - 360 * round((b.longitude - a.longitude) / 360)) / 2), 2)))), 3) AS m
  FROM antennas a JOIN antennas b ON a.du_id <> b.du_id),
near AS (SELECT du_id, other FROM p QUALIFY row_number() OVER (PARTITION BY du_id ORDER BY m, other) <= 5),
hourly AS (
  SELECT du_id, epoch_us(datetime) // 3600000000 AS h, avg(temperature) AS t
  FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL),
around AS (SELECT n.du_id, h, median(t) AS t FROM near n JOIN hourly o ON o.du_id = n.other GROUP BY ALL),
d AS (SELECT du_id, h, o.t - a.t AS diff FROM hourly o JOIN around a USING (du_id, h))
SELECT du_id, CAST(make_timestamp(h * 3600000000) AS DATE) AS day, count(*) AS n_hours, median(diff) AS bias FROM d GROUP BY ALL
