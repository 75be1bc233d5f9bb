-- Devices in readings or spectra that the registry lacks, with counts and first/last time.
WITH r AS (SELECT du_id, count(*) AS n, min(datetime) AS lo, max(datetime) AS hi FROM readings GROUP BY du_id),
s AS (SELECT du_id, count(*) AS n, min(datetime) AS lo, max(datetime) AS hi FROM spectra GROUP BY du_id),
ids AS (SELECT du_id FROM r UNION SELECT du_id FROM s)
SELECT ids.du_id, CAST(coalesce(r.n, 0) AS BIGINT) AS n_readings, CAST(coalesce(s.n, 0) AS BIGINT) AS n_spectra,
       make_timestamp(epoch_us(least(r.lo, s.lo))) AS first_seen, make_timestamp(epoch_us(greatest(r.hi, s.hi))) AS last_seen
FROM ids LEFT JOIN r ON r.du_id = ids.du_id LEFT JOIN s ON s.du_id = ids.du_id
WHERE ids.du_id NOT IN (SELECT du_id FROM antennas)
