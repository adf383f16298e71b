-- Transactions and failures per known script and exact message.
SELECT t.script_id, t.err_msg, s.script_name, count(*) AS n_tx,
       count(*) FILTER (WHERE t.success = 0) AS n_failed
FROM (SELECT DISTINCT tx_id, script_id, success, err_msg FROM tx) t JOIN scripts s ON s.script_id = t.script_id
GROUP BY t.script_id, t.err_msg, s.script_name
