-- Weighted mean power per device and frequency (> 0.1) for 'All' spectra and for the spectra within a minute of every whole
-- second that has a spectrum.
WITH c AS (SELECT DISTINCT epoch_us(datetime) // 1000000 AS sec FROM spectra),
q AS (
  SELECT strftime(make_timestamp(sec * 1000000), '%Y-%m-%d %H:%M:%S') AS time_str, s.*
  FROM c JOIN spectra s ON epoch_us(s.datetime) BETWEEN sec * 1000000 - 60000000 AND sec * 1000000 + 60000000
  UNION ALL SELECT 'All', * FROM spectra),
x AS (SELECT q.time_str, q.du_id, q.weight, f.freq[i] AS freq, q.powers_0[i] AS p0, q.powers_1[i] AS p1, q.powers_2[i] AS p2, q.powers_3[i] AS p3
      FROM q JOIN frequencies f ON f.len = q.len, LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i))
SELECT time_str, du_id, freq,
       CASE WHEN count(p0) = 0 THEN NULL ELSE sum(p0 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS chan_0,
       CASE WHEN count(p1) = 0 THEN NULL ELSE sum(p1 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS chan_1,
       CASE WHEN count(p2) = 0 THEN NULL ELSE sum(p2 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS chan_2,
       CASE WHEN count(p3) = 0 THEN NULL ELSE sum(p3 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS chan_3
FROM x WHERE freq > 0.1 GROUP BY ALL
