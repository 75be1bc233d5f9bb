-- Per raw file: distinct samples, those listed by any stored reading of their device, records without time or device, the span
-- of the samples not stored, and the state of its load.
WITH s AS (SELECT DISTINCT path, du_id, epoch_us(ts) AS us FROM file_samples WHERE ts IS NOT NULL AND du_id IS NOT NULL),
r AS (SELECT DISTINCT du_id, unnest(ts_list) AS us FROM readings),
f AS (
  SELECT s.path, count(*) AS n, count(r.us) AS n_stored, min(s.us) FILTER (WHERE r.us IS NULL) AS lo, max(s.us) FILTER (WHERE r.us IS NULL) AS hi
  FROM s LEFT JOIN r ON r.du_id = s.du_id AND r.us = s.us GROUP BY s.path),
p AS (SELECT path, count(*) FILTER (WHERE ts IS NULL OR du_id IS NULL) AS bad FROM file_samples GROUP BY path)
SELECT p.path, coalesce(n, 0) AS n_samples, coalesce(n_stored, 0) AS n_stored, bad AS n_undecoded,
       make_timestamp(lo) AS missing_from, make_timestamp(hi) AS missing_to,
       CASE WHEN bad > 0 THEN 'damaged' WHEN n_stored = n THEN 'complete' WHEN n_stored = 0 THEN 'missing' ELSE 'partial' END AS state
FROM p LEFT JOIN f ON f.path = p.path
