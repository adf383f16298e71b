-- Requests whose (tx_id, step_id) has no step row.
SELECT r.* FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM step s WHERE s.tx_id = r.tx_id AND s.step_id = r.step_id)
