-- Daily credited uptime in grid form: per UTC day, slots are that day's reading times; the
-- day's first slot earns 60 s when the device has a temperature there, a later slot its
-- gap when present at both slots and the gap is under an hour; share of the day's span.
WITH r AS (SELECT *, CAST(make_timestamp(epoch_us(datetime)) AS DATE) AS day FROM readings),
slots AS (
  SELECT day, datetime, row_number() OVER (PARTITION BY day ORDER BY datetime) AS rn
  FROM (SELECT DISTINCT day, datetime FROM r)),
seen AS (SELECT DISTINCT du_id, day FROM r),
g AS (
  SELECT s.day, s.datetime, s.rn, d.du_id, x.du_id IS NOT NULL AS present
  FROM slots s JOIN seen d ON d.day = s.day
  LEFT JOIN r x ON x.datetime = s.datetime AND x.du_id = d.du_id AND x.temperature IS NOT NULL),
g2 AS (
  SELECT *, lag(present) OVER w AS prev_present, lag(datetime) OVER w AS prev_dt
  FROM g WINDOW w AS (PARTITION BY du_id, day ORDER BY datetime)),
earned AS (
  SELECT du_id, day,
         CASE WHEN rn = 1 THEN (CASE WHEN present THEN 60000000 ELSE 0 END)
              WHEN present AND prev_present AND epoch_us(datetime) - epoch_us(prev_dt) < 3600000000
              THEN epoch_us(datetime) - epoch_us(prev_dt) ELSE 0 END AS us
  FROM g2),
span AS (SELECT day, epoch_us(max(datetime)) - epoch_us(min(datetime)) + 60000000 AS span_us FROM r GROUP BY day),
tot AS (SELECT du_id, day, sum(us) AS us FROM earned GROUP BY du_id, day)
SELECT t.du_id, t.day,
       CAST(CAST(t.us AS DECIMAL(20,0)) / 1000000 AS DECIMAL(20,6)) AS uptime_seconds,
       CAST(round(CAST(t.us AS DECIMAL(38,0)) * 100 / CAST(sp.span_us AS DECIMAL(38,0)), 2) AS DECIMAL(20,2)) AS uptime_percentage
FROM tot t JOIN span sp ON sp.day = t.day
