-- One row per spectrum and axis position of its length's axis; powers by position.
SELECT make_timestamp(epoch_us(s.datetime)) AS datetime, s.du_id, s.weight, f.freq[i] AS freq,
       s.powers_0[i] AS p0, s.powers_1[i] AS p1, s.powers_2[i] AS p2, s.powers_3[i] AS p3
FROM spectra s JOIN frequencies f ON f.len = s.len,
     LATERAL (SELECT unnest(range(1, len(f.freq) + 1)) AS i)
