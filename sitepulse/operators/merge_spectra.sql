-- Stored spectra upserted with the trace spectra: the stored row when its sample times
-- cover the new ones, the new row when the lengths differ, else weighted element-wise
-- means over the positions both arrays have (NULL weight counts as 1).
WITH d AS (SELECT DISTINCT * FROM traces),
c AS (
  SELECT ts, du_id, channel, trace, len(trace) AS n, epoch_us(ts) - epoch_us(ts) % 60000000 AS m
  FROM d WHERE trace IS NOT NULL AND len(trace) > 0 AND channel BETWEEN 0 AND 3),
votes AS (SELECT du_id, m, n, count(*) AS c FROM c GROUP BY du_id, m, n),
best AS (
  SELECT du_id, m, n FROM (
    SELECT *, row_number() OVER (PARTITION BY du_id, m ORDER BY c DESC, n DESC) AS r FROM votes) WHERE r = 1),
kept AS (SELECT c.* FROM c JOIN best ON best.du_id = c.du_id AND best.m = c.m AND best.n = c.n),
terms AS (
  SELECT k.ts, k.du_id, k.channel, k.m, k.n, f.fi AS f, t.ti AS t, k.trace[t.ti + 1] AS x
  FROM kept k,
       LATERAL (SELECT unnest(range(0, k.n // 2 + 1)) AS fi) f,
       LATERAL (SELECT unnest(range(0, k.n)) AS ti) t),
bins AS (
  SELECT ts, du_id, channel, m, n, f,
         pow(sum(x * cos(2 * pi() * f * t / n)), 2) + pow(sum(x * sin(2 * pi() * f * t / n)), 2) AS p
  FROM terms GROUP BY ts, du_id, channel, m, n, f),
means AS (
  SELECT du_id, m, channel, n, f, avg(p) AS p FROM bins GROUP BY du_id, m, channel, n, f),
chans AS (SELECT du_id, m, channel, n, list(p ORDER BY f) AS powers FROM means GROUP BY du_id, m, channel, n),
stamps AS (SELECT du_id, m, list_sort(list(DISTINCT epoch_us(ts))) AS ts_list FROM kept GROUP BY du_id, m),
new_rows AS (
SELECT make_timestamp(s.m) AS datetime, s.du_id, CAST(any_value(ch.n) AS INTEGER) AS len,
       any_value(ch.powers) FILTER (WHERE ch.channel = 0) AS powers_0,
       any_value(ch.powers) FILTER (WHERE ch.channel = 1) AS powers_1,
       any_value(ch.powers) FILTER (WHERE ch.channel = 2) AS powers_2,
       any_value(ch.powers) FILTER (WHERE ch.channel = 3) AS powers_3,
       CAST(len(s.ts_list) AS INTEGER) AS weight, s.ts_list
FROM stamps s JOIN chans ch ON ch.du_id = s.du_id AND ch.m = s.m
GROUP BY s.m, s.du_id, s.ts_list),
inc AS (SELECT * FROM new_rows),
s AS (SELECT * FROM spectra),
j AS (
  SELECT coalesce(s.datetime, inc.datetime) AS k_dt, coalesce(s.du_id, inc.du_id) AS k_du,
         s.datetime IS NOT NULL AS has_s, inc.datetime IS NOT NULL AS has_i,
         s.len AS sl, s.powers_0 AS s0, s.powers_1 AS s1, s.powers_2 AS s2, s.powers_3 AS s3,
         s.weight AS sw, s.ts_list AS st,
         inc.len AS il, inc.powers_0 AS i0, inc.powers_1 AS i1, inc.powers_2 AS i2, inc.powers_3 AS i3,
         inc.weight AS iw, inc.ts_list AS it
  FROM s FULL OUTER JOIN inc ON epoch_us(s.datetime) = epoch_us(inc.datetime) AND s.du_id = inc.du_id),
r AS (
  SELECT *,
         CASE WHEN NOT has_i OR (st IS NOT NULL AND (it IS NULL OR list_has_all(st, it))) THEN 'stored'
              WHEN NOT has_s OR sl <> il THEN 'incoming' ELSE 'merge' END AS pick,
         CAST(coalesce(sw, 1) AS DOUBLE) AS ws, CAST(coalesce(iw, 1) AS DOUBLE) AS wi
  FROM j)
SELECT make_timestamp(epoch_us(k_dt)) AS datetime, k_du AS du_id,
       CASE pick WHEN 'stored' THEN sl WHEN 'incoming' THEN il ELSE sl END AS len,
       CASE pick WHEN 'stored' THEN s0 WHEN 'incoming' THEN i0
            ELSE CASE WHEN s0 IS NULL THEN i0 WHEN i0 IS NULL THEN s0
                      ELSE list_transform(range(1, least(len(s0), len(i0)) + 1),
                                          lambda x: (ws * s0[x] + wi * i0[x]) / (ws + wi)) END END AS powers_0,
       CASE pick WHEN 'stored' THEN s1 WHEN 'incoming' THEN i1
            ELSE CASE WHEN s1 IS NULL THEN i1 WHEN i1 IS NULL THEN s1
                      ELSE list_transform(range(1, least(len(s1), len(i1)) + 1),
                                          lambda x: (ws * s1[x] + wi * i1[x]) / (ws + wi)) END END AS powers_1,
       CASE pick WHEN 'stored' THEN s2 WHEN 'incoming' THEN i2
            ELSE CASE WHEN s2 IS NULL THEN i2 WHEN i2 IS NULL THEN s2
                      ELSE list_transform(range(1, least(len(s2), len(i2)) + 1),
                                          lambda x: (ws * s2[x] + wi * i2[x]) / (ws + wi)) END END AS powers_2,
       CASE pick WHEN 'stored' THEN s3 WHEN 'incoming' THEN i3
            ELSE CASE WHEN s3 IS NULL THEN i3 WHEN i3 IS NULL THEN s3
                      ELSE list_transform(range(1, least(len(s3), len(i3)) + 1),
                                          lambda x: (ws * s3[x] + wi * i3[x]) / (ws + wi)) END END AS powers_3,
       CAST(CASE pick WHEN 'stored' THEN sw WHEN 'incoming' THEN iw
                 ELSE coalesce(sw, 1) + coalesce(iw, 1) END AS INTEGER) AS weight,
       CASE pick WHEN 'stored' THEN st WHEN 'incoming' THEN it
            ELSE CASE WHEN st IS NULL AND it IS NULL THEN NULL
                      ELSE list_sort(list_distinct(list_concat(coalesce(st, []), coalesce(it, [])))) END END AS ts_list
FROM r
