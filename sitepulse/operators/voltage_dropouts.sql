-- Per device and UTC day with a 0.0 voltage: voltage readings, dropouts, first and last.
SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE) AS day, count(*) AS n_voltage,
       count(*) FILTER (WHERE voltage = 0.0) AS n_zero,
       make_timestamp(epoch_us(min(datetime) FILTER (WHERE voltage = 0.0))) AS first_zero,
       make_timestamp(epoch_us(max(datetime) FILTER (WHERE voltage = 0.0))) AS last_zero
FROM readings WHERE voltage IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE voltage = 0.0) > 0
