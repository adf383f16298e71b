-- Transactions of known scripts with the script, plus scripts that never ran.
SELECT t.tx_id, t.script_id AS tx_script_id, t.success, t.err_msg, s.script_id, s.title, s.script_name
FROM (SELECT DISTINCT tx_id, script_id, success, err_msg FROM tx) t RIGHT JOIN scripts s ON t.script_id = s.script_id
