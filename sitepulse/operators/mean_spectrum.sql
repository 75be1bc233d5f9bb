-- Plain mean of the non-NULL powers per device, frequency (> 0.1) and channel.
WITH x AS (SELECT s.datetime, s.du_id, s.weight, f.freq[i] AS freq, s.powers_0[i] AS p0, s.powers_1[i] AS p1, s.powers_2[i] AS p2, s.powers_3[i] AS p3 FROM spectra s JOIN frequencies f ON f.len = s.len, LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i))
SELECT du_id, freq, avg(p0) AS chan_0, avg(p1) AS chan_1, avg(p2) AS chan_2, avg(p3) AS chan_3
FROM x WHERE freq > 0.1 GROUP BY du_id, freq
