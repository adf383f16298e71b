-- Distinct steps whose ordinal is 1 to 5.
SELECT DISTINCT tx_id, step_id, step, label, time_active, bytes, start_ts FROM step WHERE step IN (1, 2, 3, 4, 5)
