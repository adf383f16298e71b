-- Rank-rule percentiles of total step time of successful transactions per known script.
WITH tx1 AS (SELECT DISTINCT t.tx_id, t.script_id FROM tx t JOIN scripts s ON s.script_id = t.script_id WHERE t.success = 1),
st AS (SELECT DISTINCT tx_id, step_id, time_active FROM step),
d AS (SELECT tx1.script_id, tx1.tx_id, (SELECT sum(st.time_active) FROM st WHERE st.tx_id = tx1.tx_id) AS duration FROM tx1),
r AS (SELECT script_id, duration, rank() OVER (PARTITION BY script_id ORDER BY duration NULLS LAST) - 1 AS below,
             count(*) OVER (PARTITION BY script_id) AS n FROM d)
SELECT script_id, max(n) AS n,
       coalesce(min(duration) FILTER (WHERE duration IS NOT NULL AND below * 100 > 85 * n), 0) / 1000.0 AS p85_s,
       coalesce(min(duration) FILTER (WHERE duration IS NOT NULL AND below * 100 > 90 * n), 0) / 1000.0 AS p90_s,
       coalesce(min(duration) FILTER (WHERE duration IS NOT NULL AND below * 100 > 95 * n), 0) / 1000.0 AS p95_s
FROM r GROUP BY script_id
