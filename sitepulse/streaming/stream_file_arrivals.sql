-- Paths with a 'created' or 'moved' event: earliest such event and their number.
SELECT path, make_timestamp(epoch_us(min(seen_at))) AS first_seen_at, count(*) AS n_events
FROM arrivals WHERE reason IN ('created', 'moved') GROUP BY path
