-- 'All' and every distinct spectrum time to the second.
SELECT 'All' AS time_str
UNION
SELECT strftime(make_timestamp(epoch_us(datetime)), '%Y-%m-%d %H:%M:%S') FROM spectra
