-- Request statistics in ms per label and path for requests of steps of
-- successful transactions; unrounded.
WITH tx1 AS (SELECT DISTINCT tx_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT s.tx_id, s.step_id, s.label FROM step s JOIN tx1 ON s.tx_id = tx1.tx_id),
j AS (SELECT st.label, r.path, r.time_active, r.bytes FROM requests r JOIN st ON r.tx_id = st.tx_id AND r.step_id = st.step_id)
SELECT label, path,
       CASE WHEN count(time_active) > 0 THEN CAST(sum(time_active) AS DOUBLE) / count(time_active) END AS avg_ms,
       min(time_active) AS min_ms, max(time_active) AS max_ms, stddev_pop(time_active) AS std_ms,
       CASE WHEN count(bytes) > 0 THEN CAST(sum(bytes) AS DOUBLE) / count(bytes) END AS avg_bytes
FROM j GROUP BY label, path
