-- Every step of every successful transaction with its requests and script.
WITH st AS (SELECT DISTINCT s.tx_id, s.step_id, s.label, t.script_id FROM step s
            JOIN (SELECT DISTINCT tx_id, script_id FROM tx WHERE success = 1) t ON s.tx_id = t.tx_id)
SELECT st.label, r.path, r.url, st.tx_id, st.step_id, r.time_active, st.script_id, sc.script_name
FROM st LEFT JOIN requests r ON r.tx_id = st.tx_id AND r.step_id = st.step_id
LEFT JOIN scripts sc ON sc.script_id = st.script_id
