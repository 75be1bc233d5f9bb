-- Axis i * 500 / len, i = 0 .. len / 2, for every spectrum length without one.
SELECT len, list_transform(range(0, len // 2 + 1), lambda i: CAST(i AS DOUBLE) * 500.0::DOUBLE / CAST(len AS DOUBLE)) AS freq
FROM (SELECT DISTINCT len FROM spectra) WHERE len NOT IN (SELECT len FROM frequencies)
