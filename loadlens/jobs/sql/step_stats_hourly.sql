-- Per label and UTC hour over steps of successful transactions with a start time.
WITH tx1 AS (SELECT DISTINCT tx_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT s.tx_id, s.step_id, s.label, s.time_active, s.start_ts FROM step s JOIN tx1 ON s.tx_id = tx1.tx_id
       WHERE s.start_ts IS NOT NULL),
a AS (SELECT label, date_trunc('hour', start_ts AT TIME ZONE 'UTC') AS hour, count(time_active) AS n,
             sum(time_active) AS sm, max(time_active) AS mx FROM st GROUP BY 1, 2)
SELECT label, hour, n,
       CASE WHEN n > 0 THEN CAST(sign(sm) * ((2 * abs(sm) + 100 * n) // (200 * n)) AS DOUBLE) / 10 END AS avg_s,
       mx / 1000.0 AS max_s
FROM a
