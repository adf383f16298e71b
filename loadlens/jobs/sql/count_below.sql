-- Rows strictly faster than each distinct duration of a label, smallest value left out.
WITH s AS (SELECT DISTINCT tx_id, step_id, label, time_active FROM step WHERE time_active IS NOT NULL),
r AS (SELECT label, time_active, rank() OVER (PARTITION BY label ORDER BY time_active) - 1 AS below FROM s)
SELECT DISTINCT label, time_active, below FROM r WHERE below > 0
