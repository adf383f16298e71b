-- Rank-rule percentiles over all steps whose labels differ only in case and surrounding white space.
WITH s AS (SELECT lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label_folded, time_active
           FROM (SELECT DISTINCT tx_id, step_id, label, time_active FROM step)),
r AS (SELECT label_folded, time_active, rank() OVER (PARTITION BY label_folded ORDER BY time_active NULLS LAST) - 1 AS below,
             count(*) OVER (PARTITION BY label_folded) AS n FROM s)
SELECT label_folded, max(n) AS n,
       coalesce(min(time_active) FILTER (WHERE below * 100 > 85 * n), 0) / 1000.0 AS p85_s,
       coalesce(min(time_active) FILTER (WHERE below * 100 > 90 * n), 0) / 1000.0 AS p90_s,
       coalesce(min(time_active) FILTER (WHERE below * 100 > 95 * n), 0) / 1000.0 AS p95_s
FROM r GROUP BY label_folded
