-- Distinct steps with no request row.
SELECT DISTINCT s.tx_id, s.step_id, s.step, s.label, s.time_active FROM step s
WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.tx_id = s.tx_id AND r.step_id = s.step_id)
