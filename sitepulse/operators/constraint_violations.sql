-- Repeated (du_id, ts) keys of samples, and NULL counts of temperature and voltage.
SELECT 'duplicate_key' AS rule, du_id, make_timestamp(epoch_us(ts)) AS ts, CAST(NULL AS VARCHAR) AS "column", count(*) AS n
FROM samples GROUP BY du_id, ts HAVING count(*) > 1
UNION ALL
SELECT 'null_required', NULL, NULL, 'temperature', count(*) FROM samples WHERE temperature IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'null_required', NULL, NULL, 'voltage', count(*) FROM samples WHERE voltage IS NULL HAVING count(*) > 0
