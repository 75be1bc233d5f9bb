-- Per UTC hour, channel and frequency: devices with a power, devices whose highest power exceeds twice their median power
-- there, and whether at least two and at least half of the devices are raised.
WITH x AS (
  SELECT s.datetime, s.du_id, f.freq[i] AS freq, [s.powers_0[i], s.powers_1[i], s.powers_2[i], s.powers_3[i]] AS p
  FROM spectra s JOIN frequencies f ON f.len = s.len, LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i)),
v AS (
  SELECT epoch_us(datetime) // 3600000000 AS h, du_id, freq, c AS channel, p[c + 1] AS power
  FROM x, LATERAL (SELECT unnest(range(0, 4)) AS c)
  WHERE freq > 0.1 AND p[c + 1] IS NOT NULL AND NOT isnan(p[c + 1])),
usual AS (SELECT du_id, channel, freq, median(power) AS m FROM v GROUP BY ALL),
hourly AS (SELECT h, du_id, channel, freq, max(power) AS top FROM v GROUP BY ALL),
n AS (
  SELECT h, channel, freq, count(*) AS n_devices, count(*) FILTER (WHERE top > 2 * m) AS n_raised
  FROM hourly JOIN usual USING (du_id, channel, freq) GROUP BY ALL)
SELECT make_timestamp(h * 3600000000) AS hour, CAST(channel AS INTEGER) AS channel, freq, n_devices, n_raised,
       n_raised >= 2 AND n_raised >= 0.5 * n_devices AS interference
FROM n
