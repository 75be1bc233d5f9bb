-- Registered device positions, unchanged.
SELECT longitude, latitude, CAST(du_id AS BIGINT) AS du_id FROM antennas
