-- Total power per channel of each spectrum over axis positions above 0.1 holding a value.
WITH x AS (SELECT s.datetime, s.du_id, f.freq[i] AS freq, s.powers_0[i] AS p0, s.powers_1[i] AS p1,
                  s.powers_2[i] AS p2, s.powers_3[i] AS p3
           FROM spectra s JOIN frequencies f ON f.len = s.len,
                LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i)),
t AS (SELECT datetime, du_id, sum(p0) AS total_0, sum(p1) AS total_1, sum(p2) AS total_2, sum(p3) AS total_3
      FROM x WHERE freq > 0.1 GROUP BY datetime, du_id)
SELECT make_timestamp(epoch_us(s.datetime)) AS datetime, s.du_id, s.weight, t.total_0, t.total_1, t.total_2, t.total_3
FROM spectra s JOIN frequencies f ON f.len = s.len
LEFT JOIN t ON t.datetime = s.datetime AND t.du_id = s.du_id
