-- Every slot (reading time) x every device of the table, flagged by presence.
WITH slots AS (SELECT DISTINCT datetime FROM readings),
devices AS (SELECT DISTINCT du_id FROM readings)
SELECT make_timestamp(epoch_us(s.datetime)) AS datetime, d.du_id, r.du_id IS NOT NULL AS is_present
FROM slots s CROSS JOIN devices d
LEFT JOIN readings r ON r.datetime = s.datetime AND r.du_id = d.du_id
