-- Per raw file: rows, distinct rows, repeats, NULL and NaN temperatures, late rows, devices.
WITH d AS (SELECT file_name, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM samples) GROUP BY file_name),
mx AS (SELECT file_name, max(ts) AS latest FROM samples GROUP BY file_name),
a AS (
  SELECT s.file_name, count(*) AS n_rows,
         count(*) FILTER (WHERE temperature IS NULL) AS n_null_temperature,
         count(*) FILTER (WHERE isnan(temperature)) AS n_nan_temperature,
         count(*) FILTER (WHERE epoch_us(s.ts) < epoch_us(mx.latest) - 3600000000) AS n_late,
         count(DISTINCT du_id) AS n_devices
  FROM samples s JOIN mx ON mx.file_name = s.file_name GROUP BY s.file_name)
SELECT a.file_name, a.n_rows, d.n_distinct, a.n_rows - d.n_distinct AS n_repeated, a.n_null_temperature,
       a.n_nan_temperature, a.n_late, a.n_devices
FROM a JOIN d ON d.file_name = a.file_name
