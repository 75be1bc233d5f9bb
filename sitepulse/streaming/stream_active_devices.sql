-- Distinct reporting devices per UTC hour holding at least one reading.
SELECT make_timestamp(epoch_us(datetime) - epoch_us(datetime) % 3600000000) AS time, count(DISTINCT du_id) AS count
FROM readings GROUP BY 1
