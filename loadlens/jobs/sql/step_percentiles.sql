-- Rank-rule percentiles per label over all step rows.
WITH s AS (SELECT DISTINCT tx_id, step_id, label, time_active FROM step),
r AS (SELECT label, time_active, rank() OVER (PARTITION BY label ORDER BY time_active NULLS LAST) - 1 AS below,
             count(*) OVER (PARTITION BY label) AS n FROM s)
SELECT label,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 85 * n), 0) / 1000.0 AS p85_s,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 90 * n), 0) / 1000.0 AS p90_s,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 95 * n), 0) / 1000.0 AS p95_s
FROM r GROUP BY label
