-- Weighted mean spectrum per UTC day, device and frequency (> 0.1), with spectra counts.
WITH x AS (SELECT s.datetime, s.du_id, s.weight, f.freq[i] AS freq, s.powers_0[i] AS p0, s.powers_1[i] AS p1, s.powers_2[i] AS p2, s.powers_3[i] AS p3 FROM spectra s JOIN frequencies f ON f.len = s.len, LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i))
SELECT CAST(make_timestamp(epoch_us(datetime)) AS DATE) AS day, du_id, freq,
       CASE WHEN count(p0) = 0 THEN NULL ELSE sum(p0 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS chan_0,
       CASE WHEN count(p1) = 0 THEN NULL ELSE sum(p1 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS chan_1,
       CASE WHEN count(p2) = 0 THEN NULL ELSE sum(p2 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS chan_2,
       CASE WHEN count(p3) = 0 THEN NULL ELSE sum(p3 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS chan_3,
       count(*) AS n_spectra
FROM x WHERE freq > 0.1 GROUP BY 1, 2, 3
