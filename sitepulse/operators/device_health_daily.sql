-- Daily per-device row counts and temperature and voltage statistics (UTC days).
SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE) AS day,
       count(*) AS n_readings,
       count(*) FILTER (WHERE temperature IS NULL) AS n_null_temperature,
       count(*) FILTER (WHERE voltage IS NULL) AS n_null_voltage,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
       min(voltage) AS min_voltage, avg(voltage) AS mean_voltage,
       make_timestamp(epoch_us(min(datetime))) AS first_time, make_timestamp(epoch_us(max(datetime))) AS last_time
FROM readings GROUP BY 1, 2
