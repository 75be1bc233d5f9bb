-- Every temperature point, plus a NULL break point 120 s after each point followed by a
-- gap longer than 120 s.
WITH p AS (
  SELECT datetime, du_id, temperature, lead(datetime) OVER (PARTITION BY du_id ORDER BY datetime) AS nxt
  FROM readings)
SELECT make_timestamp(epoch_us(datetime)) AS time, du_id, temperature, false AS is_break FROM p
UNION ALL
SELECT make_timestamp(epoch_us(datetime) + 120000000) AS time, du_id, CAST(NULL AS DOUBLE) AS temperature, true AS is_break
FROM p WHERE epoch_us(nxt) - epoch_us(datetime) > 120000000
