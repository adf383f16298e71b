-- Error messages over transactions of known scripts plus scripts that never ran.
WITH t AS (SELECT DISTINCT tx_id, script_id, success, err_msg FROM tx),
rows_ AS (
  SELECT t.err_msg, t.script_id AS tx_script_id, s.script_id, s.script_name
  FROM t JOIN scripts s ON t.script_id = s.script_id
  UNION ALL
  SELECT NULL, NULL, s.script_id, s.script_name FROM scripts s
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.script_id = s.script_id)
),
g AS (
  SELECT err_msg, count(err_msg) AS err_count, min(tx_script_id) AS script_id,
         min(script_name) AS any_name
  FROM rows_ GROUP BY err_msg
)
SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, err_msg NULLS FIRST) AS INTEGER) AS position,
       err_msg, err_count, script_id, name AS script_name
FROM (
  SELECT g.err_msg, g.err_count, g.script_id,
         CASE WHEN g.script_id IS NULL THEN g.any_name ELSE (SELECT s.script_name FROM scripts s WHERE s.script_id = g.script_id) END AS name
  FROM g
)
