-- Readings with stored uptime replaced by the streak uptime (default start) where the
-- streak grid has a present cell; all other columns and rows unchanged.
WITH streaks AS (
WITH rows AS (
  SELECT datetime, du_id FROM readings
  WHERE epoch_us(datetime) > epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') - 900000000),
slots AS (SELECT DISTINCT datetime FROM rows),
devices AS (SELECT DISTINCT du_id FROM readings),
g AS (
  SELECT s.datetime, d.du_id, r.du_id IS NOT NULL AS present
  FROM slots s CROSS JOIN devices d
  LEFT JOIN rows r ON r.datetime = s.datetime AND r.du_id = d.du_id),
g2 AS (
  SELECT *, lag(present) OVER w AS prev_present, lag(datetime) OVER w AS prev_dt
  FROM g WINDOW w AS (PARTITION BY du_id ORDER BY datetime)),
g3 AS (
  SELECT *, present AND coalesce(prev_present, false) AS continues,
         CASE WHEN present AND coalesce(prev_present, false)
              THEN epoch_us(datetime) - epoch_us(prev_dt) ELSE 0 END AS step
  FROM g2),
g4 AS (
  SELECT *, sum(CASE WHEN continues THEN 0 ELSE 1 END)
              OVER (PARTITION BY du_id ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS grp
  FROM g3)
SELECT datetime AS dt, du_id AS du, present,
       CAST(CASE WHEN present
                 THEN CAST(sum(step) OVER (PARTITION BY du_id, grp ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,0)) / 1000000
                 ELSE 0 END AS DECIMAL(20,6)) AS uptime
FROM g4
)
SELECT make_timestamp(epoch_us(r.datetime)) AS datetime, r.du_id, r.temperature, r.voltage, r.weight,
       CAST(coalesce(k.uptime, r.uptime) AS DECIMAL(20,6)) AS uptime, r.ts_list
FROM readings r LEFT JOIN streaks k ON k.dt = r.datetime AND k.du = r.du_id AND k.present
