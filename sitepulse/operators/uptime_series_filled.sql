-- Stored uptime on the slots x devices grid, 0 where missing.
WITH slots AS (SELECT DISTINCT datetime FROM readings),
devices AS (SELECT DISTINCT du_id FROM readings)
SELECT make_timestamp(epoch_us(s.datetime)) AS dt, CAST(d.du_id AS VARCHAR) AS du,
       CAST(coalesce(r.uptime, 0) AS DECIMAL(20,6)) AS uptime
FROM slots s CROSS JOIN devices d
LEFT JOIN readings r ON r.datetime = s.datetime AND r.du_id = d.du_id
