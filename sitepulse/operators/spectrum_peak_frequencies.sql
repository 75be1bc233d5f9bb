-- Frequency of the largest weighted mean power per device and channel (lowest on ties).
WITH x AS (SELECT s.datetime, s.du_id, s.weight, f.freq[i] AS freq, s.powers_0[i] AS p0, s.powers_1[i] AS p1, s.powers_2[i] AS p2, s.powers_3[i] AS p3 FROM spectra s JOIN frequencies f ON f.len = s.len, LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i)),
w AS (
  SELECT du_id, freq,
         CASE WHEN count(p0) = 0 THEN NULL ELSE sum(p0 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS c0,
         CASE WHEN count(p1) = 0 THEN NULL ELSE sum(p1 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS c1,
         CASE WHEN count(p2) = 0 THEN NULL ELSE sum(p2 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS c2,
         CASE WHEN count(p3) = 0 THEN NULL ELSE sum(p3 * weight) / CAST(nullif(sum(weight), 0) AS DOUBLE) END AS c3
  FROM x WHERE freq > 0.1 GROUP BY du_id, freq),
l AS (
  SELECT du_id, freq, 0 AS channel, c0 AS p FROM w UNION ALL SELECT du_id, freq, 1, c1 FROM w
  UNION ALL SELECT du_id, freq, 2, c2 FROM w UNION ALL SELECT du_id, freq, 3, c3 FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY du_id, channel ORDER BY p DESC, freq ASC) AS k FROM l WHERE p IS NOT NULL)
SELECT du_id, CAST(channel AS INTEGER) AS channel, freq AS peak_freq, p AS peak_power FROM r WHERE k = 1
