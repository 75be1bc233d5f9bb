-- Readings in the closed middle half of the table's span.
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM readings)
SELECT make_timestamp(epoch_us(r.datetime)) AS datetime, r.du_id, r.temperature, r.voltage,
       r.weight, r.uptime, r.ts_list
FROM readings r, b
WHERE epoch_us(r.datetime) >= b.lo + round((b.hi - b.lo) * 0.25)
  AND epoch_us(r.datetime) <= b.lo + round((b.hi - b.lo) * 0.75)
