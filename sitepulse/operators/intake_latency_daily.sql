-- Per UTC day of first arrival, over files with an accepted name: files, files ever loaded, files tried in vain, and delays from
-- arrival to stable size (four equal sizes within 300 s) and to the first successful load at or after arrival.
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
files AS (
  SELECT path, min(seen_at) AS seen FROM arrivals
  WHERE string_split(path, '/')[-1] GLOB 'GP80*_MD_*-10s-*' GROUP BY path),
loaded AS (
  SELECT f.path, count(*) AS n, min(l.finished_at) FILTER (WHERE l.ok AND l.finished_at >= f.seen) AS at
  FROM files f JOIN load_log l ON l.path = f.path GROUP BY f.path),
x AS (
  SELECT epoch_us(f.seen) // 86400000000 AS d, epoch_us(s.at) - epoch_us(f.seen) AS stab, epoch_us(l.at) - epoch_us(f.seen) AS ld, l.n
  FROM files f LEFT JOIN stable s ON s.path = f.path LEFT JOIN loaded l ON l.path = f.path)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, count(*) AS n_files, count(ld) AS n_loaded,
       count(*) FILTER (WHERE ld IS NULL AND n > 0) AS n_failed,
       quantile_disc(stab, 0.5) / 1e6 AS median_stable_seconds, quantile_disc(ld, 0.5) / 1e6 AS median_load_seconds,
       quantile_disc(ld, 0.95) / 1e6 AS p95_load_seconds, max(ld) / 1e6 AS max_load_seconds
FROM x GROUP BY d
