-- Rows, NULL keys, repeats, key conflicts and orphans per table.
SELECT 'scripts' AS table_name, (SELECT count(*) FROM scripts) AS rows,
       (SELECT count(*) FROM scripts WHERE script_id IS NULL) AS null_key,
       (SELECT count(*) FROM scripts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scripts)) AS repeated,
       (SELECT count(*) FROM (SELECT script_id FROM (SELECT DISTINCT * FROM scripts) GROUP BY script_id HAVING count(*) > 1)) AS key_conflicts,
       CAST(0 AS BIGINT) AS orphans
UNION ALL
SELECT 'tx', (SELECT count(*) FROM tx), (SELECT count(*) FROM tx WHERE tx_id IS NULL),
       (SELECT count(*) FROM tx) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx)),
       (SELECT count(*) FROM (SELECT tx_id FROM (SELECT DISTINCT * FROM tx) GROUP BY tx_id HAVING count(*) > 1)),
       (SELECT count(*) FROM tx WHERE script_id IS NULL OR script_id NOT IN (SELECT script_id FROM scripts WHERE script_id IS NOT NULL))
UNION ALL
SELECT 'step', (SELECT count(*) FROM step), (SELECT count(*) FROM step WHERE tx_id IS NULL OR step_id IS NULL),
       (SELECT count(*) FROM step) - (SELECT count(*) FROM (SELECT DISTINCT * FROM step)),
       (SELECT count(*) FROM (SELECT tx_id, step_id FROM (SELECT DISTINCT * FROM step) GROUP BY tx_id, step_id HAVING count(*) > 1)),
       (SELECT count(*) FROM step s WHERE NOT EXISTS (SELECT 1 FROM tx t WHERE t.tx_id = s.tx_id))
UNION ALL
SELECT 'requests', (SELECT count(*) FROM requests), (SELECT count(*) FROM requests WHERE tx_id IS NULL OR step_id IS NULL),
       (SELECT count(*) FROM requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM requests)),
       CAST(0 AS BIGINT),
       (SELECT count(*) FROM requests r WHERE NOT EXISTS (SELECT 1 FROM step s WHERE s.tx_id = r.tx_id AND s.step_id = r.step_id))
