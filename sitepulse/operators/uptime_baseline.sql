-- Latest non-NULL stored uptime per device at or before the latest reading time.
SELECT du_id, make_timestamp(epoch_us(max(datetime))) AS base_time, arg_max(uptime, datetime) AS base_uptime
FROM readings
WHERE uptime IS NOT NULL AND datetime <= (SELECT max(datetime) FROM readings)
GROUP BY du_id
