-- Requests of steps of successful transactions, with the step's label and ordinal.
WITH st AS (SELECT DISTINCT s.tx_id, s.step_id, s.label, s.step FROM step s
            JOIN (SELECT DISTINCT tx_id FROM tx WHERE success = 1) t ON s.tx_id = t.tx_id)
SELECT r.tx_id, r.step_id, st.label, st.step, r.path, r.url, r.time_active, r.bytes
FROM requests r JOIN st ON r.tx_id = st.tx_id AND r.step_id = st.step_id
