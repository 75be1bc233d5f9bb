-- The readings table after loading the arrived files: minute rollups of the samples of every accepted file that has samples
-- and no record without time or device, merged into the stored readings by weighted mean unless these list the sample times already.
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
bad AS (SELECT path FROM file_samples WHERE ts IS NULL OR du_id IS NULL),
d AS (
  SELECT DISTINCT * FROM file_samples
  WHERE path IN (SELECT path FROM outcome WHERE status = 'accepted') AND path NOT IN (SELECT path FROM bad)),
r AS (
  SELECT du_id, epoch_us(ts) - epoch_us(ts) % 60000000 AS m,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t,
         CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS v, epoch_us(ts) AS us
  FROM d),
inc AS (
  SELECT m AS k, du_id, avg(t) AS temperature, avg(v) AS voltage, CAST(count(*) AS INTEGER) AS weight,
         list_sort(list(us)) AS ts_list
  FROM r GROUP BY m, du_id),
s AS (SELECT epoch_us(datetime) AS k, du_id, temperature, voltage, weight, uptime, ts_list FROM readings),
j AS (
  SELECT coalesce(s.k, i.k) AS k, coalesce(s.du_id, i.du_id) AS du_id,
         s.k IS NOT NULL AS has_s, i.k IS NOT NULL AS has_i,
         s.temperature AS st, s.voltage AS sv, s.weight AS sw, s.uptime AS su, s.ts_list AS sl,
         i.temperature AS it, i.voltage AS iv, i.weight AS iw, i.ts_list AS il
  FROM s FULL OUTER JOIN inc i ON s.k = i.k AND s.du_id = i.du_id),
decided AS (SELECT *, NOT has_i OR (sl IS NOT NULL AND (il IS NULL OR list_has_all(sl, il))) AS keep_s FROM j)
SELECT make_timestamp(k) AS datetime, du_id,
  CASE WHEN NOT has_s THEN it WHEN keep_s THEN st
       WHEN (st IS NOT NULL AND sw IS NOT NULL) OR (it IS NOT NULL AND iw IS NOT NULL)
       THEN (CASE WHEN st IS NOT NULL AND sw IS NOT NULL THEN st * sw ELSE 0.0 END
             + CASE WHEN it IS NOT NULL AND iw IS NOT NULL THEN it * iw ELSE 0.0 END)
            / CAST(nullif(CASE WHEN st IS NOT NULL AND sw IS NOT NULL THEN sw ELSE 0 END
                          + CASE WHEN it IS NOT NULL AND iw IS NOT NULL THEN iw ELSE 0 END, 0) AS DOUBLE)
       ELSE coalesce(st, it) END AS temperature,
  CASE WHEN NOT has_s THEN iv WHEN keep_s THEN sv
       WHEN (sv IS NOT NULL AND sw IS NOT NULL) OR (iv IS NOT NULL AND iw IS NOT NULL)
       THEN (CASE WHEN sv IS NOT NULL AND sw IS NOT NULL THEN sv * sw ELSE 0.0 END
             + CASE WHEN iv IS NOT NULL AND iw IS NOT NULL THEN iv * iw ELSE 0.0 END)
            / CAST(nullif(CASE WHEN sv IS NOT NULL AND sw IS NOT NULL THEN sw ELSE 0 END
                          + CASE WHEN iv IS NOT NULL AND iw IS NOT NULL THEN iw ELSE 0 END, 0) AS DOUBLE)
       ELSE coalesce(sv, iv) END AS voltage,
  CAST(CASE WHEN NOT has_s THEN iw WHEN keep_s THEN sw WHEN sw IS NULL AND iw IS NULL THEN NULL
            ELSE coalesce(sw, 0) + coalesce(iw, 0) END AS INTEGER) AS weight,
  CAST(CASE WHEN NOT has_s THEN NULL ELSE su END AS DECIMAL(20,6)) AS uptime,
  CASE WHEN NOT has_s THEN il WHEN keep_s THEN sl WHEN sl IS NULL AND il IS NULL THEN NULL
       ELSE list_sort(list_distinct(list_concat(coalesce(sl, []), coalesce(il, [])))) END AS ts_list
FROM decided
