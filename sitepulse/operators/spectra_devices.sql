-- Devices with at least one spectrum.
SELECT DISTINCT du_id FROM spectra
