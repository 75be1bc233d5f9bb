-- Per-device, per-minute mean power spectra from distinct valid traces, by a direct DFT:
-- power[k] = (sum x[n] cos(2 pi k n / N))^2 + (sum x[n] sin(2 pi k n / N))^2,
-- k = 0 .. N/2, keeping only traces of the minute's most frequent length (ties: larger).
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
stamps AS (SELECT du_id, m, list_sort(list(DISTINCT epoch_us(ts))) AS ts_list FROM kept GROUP BY du_id, m)
SELECT make_timestamp(s.m) AS datetime, s.du_id, CAST(any_value(ch.n) AS INTEGER) AS len,
       any_value(ch.powers) FILTER (WHERE ch.channel = 0) AS powers_0,
       any_value(ch.powers) FILTER (WHERE ch.channel = 1) AS powers_1,
       any_value(ch.powers) FILTER (WHERE ch.channel = 2) AS powers_2,
       any_value(ch.powers) FILTER (WHERE ch.channel = 3) AS powers_3,
       CAST(len(s.ts_list) AS INTEGER) AS weight, s.ts_list
FROM stamps s JOIN chans ch ON ch.du_id = s.du_id AND ch.m = s.m
GROUP BY s.m, s.du_id, s.ts_list
