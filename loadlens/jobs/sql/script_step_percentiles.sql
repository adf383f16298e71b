-- Rank-rule percentiles per known script and label over steps of successful transactions.
WITH tx1 AS (SELECT DISTINCT t.tx_id, t.script_id FROM tx t JOIN scripts s ON s.script_id = t.script_id WHERE t.success = 1),
st AS (SELECT DISTINCT s.tx_id, s.step_id, s.label, s.time_active, tx1.script_id FROM step s JOIN tx1 ON s.tx_id = tx1.tx_id),
r AS (SELECT script_id, label, time_active,
             rank() OVER (PARTITION BY script_id, label ORDER BY time_active NULLS LAST) - 1 AS below,
             count(*) OVER (PARTITION BY script_id, label) AS n FROM st)
SELECT script_id, label, max(n) AS n,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 85 * n), 0) / 1000.0 AS p85_s,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 90 * n), 0) / 1000.0 AS p90_s,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 95 * n), 0) / 1000.0 AS p95_s
FROM r GROUP BY script_id, label
