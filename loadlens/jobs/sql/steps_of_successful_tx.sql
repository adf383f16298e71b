-- Distinct steps of successful transactions with the transaction's script id.
SELECT DISTINCT s.tx_id, s.step_id, s.step, s.label, s.time_active, s.bytes, t.script_id
FROM step s JOIN (SELECT DISTINCT tx_id, script_id FROM tx WHERE success = 1) t ON s.tx_id = t.tx_id
