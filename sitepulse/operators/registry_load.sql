-- Registry rows that pass the rules: ids present and unique, coordinates present and in range.
WITH c AS (SELECT du_id, count(*) AS n FROM antennas GROUP BY du_id)
SELECT CAST(a.du_id AS BIGINT) AS du_id, a.longitude, a.latitude, a.altitude
FROM antennas a JOIN c ON c.du_id = a.du_id
WHERE c.n = 1 AND a.longitude IS NOT NULL AND a.latitude IS NOT NULL
  AND a.longitude BETWEEN -180 AND 180 AND a.latitude BETWEEN -90 AND 90
