-- One row per UTC day from the first to the last reading, spectrum or arrival: devices by registration, mean share of minutes
-- with a temperature, seconds of fleet outages within the day, dead channels and files by outcome.
WITH p AS (SELECT path, polled_at, size, min(polled_at) OVER (PARTITION BY path) AS t0 FROM polls),
nn AS (
  SELECT *, lag(size) OVER (PARTITION BY path ORDER BY polled_at) AS prev FROM p WHERE size IS NOT NULL),
runs AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> size THEN 1 ELSE 0 END)
              OVER (PARTITION BY path ORDER BY polled_at ROWS UNBOUNDED PRECEDING) AS rid
  FROM nn),
pos AS (SELECT *, row_number() OVER (PARTITION BY path, rid ORDER BY polled_at) AS k FROM runs),
stable AS (
  SELECT path, min(polled_at) AS at, arg_min(size, polled_at) AS sz FROM pos
  WHERE k = 4 AND epoch_us(polled_at) <= epoch_us(t0) + 300000000 GROUP BY path),
late AS (
  SELECT path, min(polled_at) AS at FROM p WHERE epoch_us(polled_at) > epoch_us(t0) + 300000000 GROUP BY path),
late_size AS (
  SELECT l.path, arg_max(p.size, p.polled_at) AS sz FROM late l
  JOIN p ON p.path = l.path AND p.polled_at <= l.at AND p.size IS NOT NULL GROUP BY l.path),
last_size AS (SELECT path, arg_max(size, polled_at) AS sz FROM p WHERE size IS NOT NULL GROUP BY path),
stability AS (
  SELECT q.path,
         CASE WHEN s.at IS NOT NULL THEN 'stable' WHEN l.at IS NOT NULL THEN 'unstable' ELSE 'pending' END AS status,
         coalesce(s.at, l.at) AS decided_at,
         CASE WHEN s.at IS NOT NULL THEN s.sz WHEN l.at IS NOT NULL THEN ls.sz ELSE la.sz END AS size
  FROM (SELECT DISTINCT path FROM polls) q
  LEFT JOIN stable s ON s.path = q.path LEFT JOIN late l ON l.path = q.path
  LEFT JOIN late_size ls ON ls.path = q.path LEFT JOIN last_size la ON la.path = q.path),
paths AS (SELECT DISTINCT path, string_split(path, '/')[-1] AS filename FROM arrivals),
outcome AS (
  SELECT a.path, a.filename,
         CASE WHEN starts_with(a.filename, '.') THEN 'hidden'
              WHEN a.filename IN (SELECT filename FROM processed_files) THEN 'done_before'
              WHEN st.status IS NULL OR st.status = 'pending' THEN 'pending'
              WHEN st.status = 'unstable' THEN 'unstable'
              WHEN NOT (a.filename GLOB 'GP80*_MD_*-10s-*') THEN 'rejected'
              ELSE 'accepted' END AS status,
         st.decided_at AS stab_at
  FROM paths a LEFT JOIN stability st ON st.path = a.path),
intake AS (
  SELECT path, filename, status,
         CASE WHEN status IN ('unstable', 'rejected', 'accepted') THEN make_timestamp(epoch_us(stab_at)) END AS decided_at,
         CASE WHEN status = 'accepted' THEN regexp_replace(filename, '\.[^.]*$', '') || '.root' END AS converted_name
  FROM outcome),
first AS (SELECT path, min(seen_at) AS first_seen FROM arrivals GROUP BY path),
files AS (
  SELECT CAST(make_timestamp(epoch_us(f.first_seen)) AS DATE) AS day, i.status
  FROM intake i JOIN first f ON f.path = i.path),
l AS (
  SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE) AS day, 0 AS channel, powers_0 AS p FROM spectra
  UNION ALL SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE), 1, powers_1 FROM spectra
  UNION ALL SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE), 2, powers_2 FROM spectra
  UNION ALL SELECT du_id, CAST(make_timestamp(epoch_us(datetime)) AS DATE), 3, powers_3 FROM spectra),
a AS (
  SELECT du_id, day, CAST(channel AS INTEGER) AS channel, count(*) AS n_spectra,
         count(*) FILTER (WHERE p IS NULL OR len(p) = 0) AS n_missing,
         count(*) FILTER (WHERE len(p) > 0 AND list_bool_and(list_transform(p, lambda x: x = 0))) AS n_zero
  FROM l GROUP BY 1, 2, 3),
t AS (
  SELECT epoch_us(datetime) AS us FROM readings UNION ALL SELECT epoch_us(datetime) FROM spectra
  UNION ALL SELECT epoch_us(seen_at) FROM arrivals),
days AS (
  SELECT unnest(range(min(us) // 86400000000, max(us) // 86400000000 + 1)) AS n FROM t),
dev AS (
  SELECT r.du_id, epoch_us(r.datetime) // 86400000000 AS n, any_value(g.du_id) IS NOT NULL AS known,
         count(DISTINCT r.datetime) FILTER (WHERE r.temperature IS NOT NULL) AS minutes
  FROM readings r LEFT JOIN antennas g ON g.du_id = r.du_id GROUP BY 1, 2),
slots AS (SELECT DISTINCT epoch_us(datetime) AS us FROM readings),
gaps AS (SELECT us, lead(us) OVER (ORDER BY us) AS nxt FROM slots)
SELECT CAST(make_timestamp(n * 86400000000) AS DATE) AS day,
  (SELECT count(*) FROM dev v WHERE v.n = days.n AND known) AS n_reporting,
  (SELECT count(*) FROM antennas) - (SELECT count(*) FROM dev v WHERE v.n = days.n AND known) AS n_silent,
  (SELECT count(*) FROM dev v WHERE v.n = days.n AND NOT known) AS n_unregistered,
  (SELECT coalesce(sum(100.0 * least(minutes, 1440) / 1440), 0) FROM dev v WHERE v.n = days.n AND known)
    / nullif((SELECT count(*) FROM antennas), 0) AS taking_pct,
  coalesce((SELECT sum(greatest(0, least(nxt, (days.n + 1) * 86400000000) - greatest(us, days.n * 86400000000))) / 1000000.0
            FROM gaps WHERE nxt - us > 600000000), 0) AS outage_seconds,
  (SELECT count(*) FROM a WHERE a.day = CAST(make_timestamp(n * 86400000000) AS DATE) AND n_missing + n_zero = n_spectra) AS n_dead_channels,
  (SELECT count(*) FROM files f WHERE f.day = CAST(make_timestamp(n * 86400000000) AS DATE) AND status = 'accepted') AS n_accepted,
  (SELECT count(*) FROM files f WHERE f.day = CAST(make_timestamp(n * 86400000000) AS DATE) AND status = 'rejected') AS n_rejected,
  (SELECT count(*) FROM files f WHERE f.day = CAST(make_timestamp(n * 86400000000) AS DATE) AND status = 'unstable') AS n_unstable
FROM days
