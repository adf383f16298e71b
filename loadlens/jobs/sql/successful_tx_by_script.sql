-- Successful transactions of known scripts with the script's title.
SELECT t.tx_id, t.script_id, s.title
FROM (SELECT DISTINCT tx_id, script_id FROM tx WHERE success = 1) t JOIN scripts s ON t.script_id = s.script_id
