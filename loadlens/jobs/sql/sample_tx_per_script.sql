-- Lowest successful transaction id per known script.
SELECT s.script_id, min(t.tx_id) AS tx_id FROM tx t JOIN scripts s ON s.script_id = t.script_id
WHERE t.success = 1 GROUP BY s.script_id
