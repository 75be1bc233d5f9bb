-- Visible arrived names not in the ledger: first arrival, its path, and event count.
WITH e AS (
  SELECT string_split(path, '/')[-1] AS filename, path, seen_at FROM arrivals
  WHERE NOT starts_with(string_split(path, '/')[-1], '.')),
k AS (SELECT * FROM e WHERE filename NOT IN (SELECT filename FROM processed_files)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY seen_at, path) AS rn,
         count(*) OVER (PARTITION BY filename) AS n
  FROM k)
SELECT filename, path, make_timestamp(epoch_us(seen_at)) AS first_seen_at, n AS n_events FROM r WHERE rn = 1
