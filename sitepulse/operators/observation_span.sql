-- First and last reading time and the observed span (last - first + 60 s).
SELECT CAST(CAST(epoch_us(max(datetime)) - epoch_us(min(datetime)) AS DECIMAL(20,0)) / 1000000 + 60 AS DECIMAL(20,6)) AS duration,
       make_timestamp(epoch_us(min(datetime))) AS min_time, make_timestamp(epoch_us(max(datetime))) AS max_time
FROM readings
