-- Trimmed, non-blank names of the text ledger that the ledger table lacks.
WITH t AS (SELECT trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS filename FROM ledger_lines)
SELECT DISTINCT filename FROM t WHERE filename <> '' AND filename NOT IN (SELECT filename FROM processed_files)
