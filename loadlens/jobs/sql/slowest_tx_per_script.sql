-- Five longest successful transactions per known script, by total step time, ties kept.
WITH tx1 AS (SELECT DISTINCT t.tx_id, t.script_id FROM tx t JOIN scripts s ON s.script_id = t.script_id WHERE t.success = 1),
st AS (SELECT DISTINCT tx_id, step_id, time_active FROM step),
d AS (SELECT tx1.script_id, tx1.tx_id, sum(st.time_active) AS duration_ms, count(*) AS n_steps
      FROM tx1 JOIN st ON st.tx_id = tx1.tx_id GROUP BY 1, 2)
SELECT * FROM (
  SELECT script_id, tx_id, duration_ms, n_steps,
         rank() OVER (PARTITION BY script_id ORDER BY duration_ms DESC) AS rank
  FROM d WHERE duration_ms IS NOT NULL
) WHERE rank <= 5
