-- Rank-rule percentiles of API request time per label and path, in ms.
WITH tx1 AS (SELECT DISTINCT tx_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT s.tx_id, s.step_id, s.label FROM step s JOIN tx1 ON s.tx_id = tx1.tx_id),
j AS (SELECT st.label, r.path, r.time_active FROM requests r JOIN st ON r.tx_id = st.tx_id AND r.step_id = st.step_id
      WHERE starts_with(translate(r.path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/app/api')),
r AS (SELECT label, path, time_active,
             rank() OVER (PARTITION BY label, path ORDER BY time_active NULLS LAST) - 1 AS below,
             count(*) OVER (PARTITION BY label, path) AS n FROM j)
SELECT label, path, max(n) AS n,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 85 * n), 0) AS p85_ms,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 90 * n), 0) AS p90_ms,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 95 * n), 0) AS p95_ms
FROM r GROUP BY label, path
