-- Registered devices with no reading in the last 60 minutes before the latest reading.
WITH t AS (SELECT epoch_us(max(datetime)) AS t FROM readings),
last AS (SELECT du_id, max(datetime) AS last_seen FROM readings GROUP BY du_id)
SELECT CAST(a.du_id AS BIGINT) AS du_id, make_timestamp(epoch_us(l.last_seen)) AS last_seen,
       CAST((t.t - epoch_us(l.last_seen)) // 1000000 AS BIGINT) AS silent_seconds
FROM antennas a CROSS JOIN t LEFT JOIN last l ON l.du_id = a.du_id
WHERE l.last_seen IS NULL OR epoch_us(l.last_seen) <= t.t - 3600000000
