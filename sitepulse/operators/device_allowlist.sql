-- Readings of registered devices only.
SELECT make_timestamp(epoch_us(datetime)) AS datetime, du_id, temperature, voltage, weight, uptime, ts_list
FROM readings WHERE du_id IN (SELECT du_id FROM antennas)
