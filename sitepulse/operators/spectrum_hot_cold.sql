-- Mean spectrum of the month before 'now' (midpoint of the span plus one month) and of
-- older spectra, kept apart.
WITH b AS (SELECT epoch_us(min(datetime)) AS lo, epoch_us(max(datetime)) AS hi FROM spectra),
sp AS (SELECT make_timestamp(lo + (hi - lo) // 2) + INTERVAL 1 MONTH - INTERVAL 1 MONTH AS split FROM b),
x AS (SELECT s.datetime, s.du_id, s.weight, f.freq[i] AS freq, s.powers_0[i] AS p0, s.powers_1[i] AS p1, s.powers_2[i] AS p2, s.powers_3[i] AS p3 FROM spectra s JOIN frequencies f ON f.len = s.len, LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i))
SELECT CASE WHEN make_timestamp(epoch_us(x.datetime)) >= sp.split THEN 'recent' ELSE 'older' END AS half,
       du_id, freq AS frequency, avg(p0) AS chan_0, avg(p1) AS chan_1, avg(p2) AS chan_2, avg(p3) AS chan_3
FROM x, sp WHERE freq > 0.1 GROUP BY 1, 2, 3
