-- Decibels of every channel total above 0, the temperature of the device's nearest reading within 60 s (the earlier one of two),
-- and the decibels less the line fitted over temperature for the device and channel.
WITH x AS (SELECT s.datetime, s.du_id, f.freq[i] AS freq, [s.powers_0[i], s.powers_1[i], s.powers_2[i], s.powers_3[i]] AS p
           FROM spectra s JOIN frequencies f ON f.len = s.len, LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i)),
tot AS (SELECT datetime, du_id, c AS channel, sum(p[c + 1]) AS total FROM x, LATERAL (SELECT unnest(range(0, 4)) AS c) WHERE freq > 0.1 GROUP BY ALL),
near AS (
  SELECT s.du_id, s.datetime, arg_min(r.temperature, (abs(epoch_us(r.datetime) - epoch_us(s.datetime)), epoch_us(r.datetime))) AS temperature
  FROM (SELECT DISTINCT du_id, datetime FROM spectra) s JOIN readings r ON r.du_id = s.du_id
   AND abs(epoch_us(r.datetime) - epoch_us(s.datetime)) <= 60000000 AND isfinite(r.temperature) GROUP BY ALL),
y AS (
  SELECT t.datetime, t.du_id, t.channel, 10 * log10(total) AS db, n.temperature AS temp
  FROM tot t LEFT JOIN near n ON n.du_id = t.du_id AND n.datetime = t.datetime WHERE isfinite(total) AND total > 0),
fit AS (
  SELECT du_id, channel, avg(temp) AS m, CASE WHEN min(temp) < max(temp) THEN regr_slope(db, temp) ELSE 0 END AS slope
  FROM y WHERE temp IS NOT NULL GROUP BY ALL)
SELECT make_timestamp(epoch_us(datetime)) AS datetime, y.du_id, CAST(y.channel AS INTEGER) AS channel, db AS power_db, temp AS temperature,
       db - slope * (temp - m) AS corrected_db
FROM y LEFT JOIN fit f ON f.du_id = y.du_id AND f.channel = y.channel
