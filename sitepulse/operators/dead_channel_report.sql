-- Per device, UTC day and channel: spectra, spectra missing the channel, spectra with the
-- channel all zero, and whether the channel was dead all day.
WITH l AS (
  SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE) AS day, 0 AS channel, powers_0 AS p FROM spectra
  UNION ALL SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE), 1, powers_1 FROM spectra
  UNION ALL SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE), 2, powers_2 FROM spectra
  UNION ALL SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE), 3, powers_3 FROM spectra),
a AS (
  SELECT du_id, day, CAST(channel AS INTEGER) AS channel, count(*) AS n_spectra,
         count(*) FILTER (WHERE p IS NULL OR len(p) = 0) AS n_missing,
         count(*) FILTER (WHERE len(p) > 0 AND list_bool_and(list_transform(p, lambda x: x = 0))) AS n_zero
  FROM l GROUP BY 1, 2, 3)
SELECT *, n_missing + n_zero = n_spectra AS dead FROM a
