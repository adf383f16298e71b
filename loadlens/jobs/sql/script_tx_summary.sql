-- Outcome counts per script id occurring in scripts or tx.
WITH t AS (SELECT DISTINCT tx_id, script_id, success FROM tx),
a AS (SELECT script_id, count(*) AS n_tx, count(*) FILTER (WHERE success = 1) AS n_success,
             count(*) FILTER (WHERE success = 0) AS n_failed FROM t GROUP BY script_id),
ids AS (SELECT script_id FROM scripts UNION SELECT script_id FROM t)
SELECT ids.script_id, s.script_name, coalesce(a.n_tx, 0) AS n_tx, coalesce(a.n_success, 0) AS n_success,
       coalesce(a.n_failed, 0) AS n_failed,
       coalesce(a.n_tx, 0) - coalesce(a.n_success, 0) - coalesce(a.n_failed, 0) AS n_other,
       CASE WHEN coalesce(a.n_tx, 0) > 0 THEN a.n_success / a.n_tx END AS success_rate
FROM ids LEFT JOIN a ON ids.script_id IS NOT DISTINCT FROM a.script_id
LEFT JOIN scripts s ON s.script_id = ids.script_id
