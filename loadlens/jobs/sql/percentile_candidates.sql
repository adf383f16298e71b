-- Distinct durations whose strictly-faster share exceeds 85 percent.
WITH s AS (SELECT DISTINCT tx_id, step_id, label, time_active FROM step),
r AS (SELECT label, time_active, rank() OVER (PARTITION BY label ORDER BY time_active NULLS LAST) - 1 AS below,
             count(*) OVER (PARTITION BY label) AS n FROM s)
SELECT DISTINCT label, time_active, below, n FROM r
WHERE time_active IS NOT NULL AND below * 100 > 85 * n
