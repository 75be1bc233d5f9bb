-- Periods longer than 600 s between consecutive reading times of the whole fleet.
WITH s AS (SELECT DISTINCT datetime FROM readings),
n AS (SELECT datetime, lead(datetime) OVER (ORDER BY datetime) AS nxt FROM s)
SELECT make_timestamp(epoch_us(datetime)) AS outage_start, make_timestamp(epoch_us(nxt)) AS outage_end,
       CAST((epoch_us(nxt) - epoch_us(datetime)) // 1000000 AS BIGINT) AS seconds
FROM n WHERE epoch_us(nxt) - epoch_us(datetime) > 600000000
