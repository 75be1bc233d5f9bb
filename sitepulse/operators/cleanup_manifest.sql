-- Raw and converted paths of accepted files.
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
  FROM outcome)
SELECT filename, path AS raw_path, '/data/converted/' || converted_name AS converted_path
FROM intake WHERE status = 'accepted'
