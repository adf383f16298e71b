-- Step rows per label, NULL durations included.
SELECT label, count(*) AS n FROM (SELECT DISTINCT tx_id, step_id, label FROM step) GROUP BY label
