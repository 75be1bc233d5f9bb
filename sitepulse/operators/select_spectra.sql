-- Spectra of the whole table (default range: earliest to latest spectrum).
SELECT make_timestamp(epoch_us(datetime)) AS datetime, du_id, len, powers_0, powers_1, powers_2,
       powers_3, weight, ts_list
FROM spectra
