-- Transactions that reached each step of a script and those that failed there.
WITH t AS (SELECT DISTINCT tx_id, script_id, success, err_msg FROM tx),
s AS (SELECT DISTINCT tx_id, step_id, step, label FROM step),
j AS (SELECT t.*, s.step_id, s.step, s.label FROM t LEFT JOIN s USING (tx_id)),
f AS (SELECT script_id, step, tx_id, err_msg FROM j
      WHERE success = 0 AND step_id IS NOT DISTINCT FROM (SELECT max(step_id) FROM s WHERE s.tx_id = j.tx_id)),
g AS (SELECT script_id, step, count(DISTINCT tx_id) AS n_reached FROM j GROUP BY script_id, step)
SELECT script_id, step, (SELECT script_name FROM scripts WHERE scripts.script_id = g.script_id) AS script_name,
       (SELECT label FROM j WHERE j.script_id IS NOT DISTINCT FROM g.script_id AND j.step IS NOT DISTINCT FROM g.step AND label IS NOT NULL
        GROUP BY label ORDER BY count(*) DESC, label LIMIT 1) AS label,
       n_reached,
       (SELECT count(*) FROM f WHERE f.script_id IS NOT DISTINCT FROM g.script_id AND f.step IS NOT DISTINCT FROM g.step) AS n_failed,
       (SELECT err_msg FROM f WHERE f.script_id IS NOT DISTINCT FROM g.script_id AND f.step IS NOT DISTINCT FROM g.step AND err_msg IS NOT NULL
        GROUP BY err_msg ORDER BY count(*) DESC, err_msg LIMIT 1) AS top_err_msg
FROM g
