-- Distinct step rows of the label 'login', matched exactly.
SELECT DISTINCT tx_id, step_id, step, label, time_active, bytes, start_ts FROM step WHERE label = 'login'
