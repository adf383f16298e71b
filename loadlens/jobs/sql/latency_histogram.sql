-- Step rows per label and duration, all transactions.
SELECT label, time_active, count(*) AS r
FROM (SELECT DISTINCT tx_id, step_id, label, time_active FROM step) GROUP BY label, time_active
