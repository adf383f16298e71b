-- Distinct steps of the lowest successful transaction of each known script.
WITH sample AS (SELECT min(t.tx_id) AS tx_id FROM tx t JOIN scripts s ON s.script_id = t.script_id
                WHERE t.success = 1 GROUP BY s.script_id)
SELECT DISTINCT st.tx_id, st.step_id, st.step, st.label, st.time_active, st.bytes, st.start_ts
FROM step st WHERE st.tx_id IN (SELECT tx_id FROM sample)
