-- The readings table after loading the samples: stored readings upserted with the minute rollups of the samples: weighted means where
-- both sides hold a key, unless the stored sample times already cover the rollup's.
WITH d AS (SELECT DISTINCT * FROM samples),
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
