-- Step statistics with percentiles filled in by label from the rank-rule percentiles.
WITH stats AS (
WITH tx1 AS (SELECT DISTINCT tx_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT tx_id, step_id, step, label, time_active, bytes FROM step),
a AS (
  SELECT label, count(time_active) AS n, min(time_active) AS mn, max(time_active) AS mx, sum(time_active) AS sm,
         stddev_pop(time_active) AS sd, sum(bytes) AS bs, count(bytes) AS bn
  FROM st JOIN tx1 ON st.tx_id = tx1.tx_id GROUP BY label
)
SELECT label, n,
       CAST(sign(mn) * ((2 * abs(mn) + 100) // 200) AS DOUBLE) / 10 AS min_s,
       CAST(sign(mx) * ((2 * abs(mx) + 100) // 200) AS DOUBLE) / 10 AS max_s,
       CASE WHEN n > 0 THEN CAST(sign(sm) * ((2 * abs(sm) + 100 * n) // (200 * n)) AS DOUBLE) / 10 END AS avg_s,
       round(sd / 1000.0, 1) AS std_s,
       CASE WHEN bn > 0 THEN CAST(sign(bs) * ((20 * abs(bs) + bn) // (2 * bn)) AS DOUBLE) / 10 END AS avg_bytes
FROM a
),
pct AS (
WITH s AS (SELECT DISTINCT tx_id, step_id, label, time_active FROM step),
r AS (SELECT label, time_active, rank() OVER (PARTITION BY label ORDER BY time_active NULLS LAST) - 1 AS below,
             count(*) OVER (PARTITION BY label) AS n FROM s)
SELECT label,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 85 * n), 0) / 1000.0 AS p85_s,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 90 * n), 0) / 1000.0 AS p90_s,
       coalesce(min(time_active) FILTER (WHERE time_active IS NOT NULL AND below * 100 > 95 * n), 0) / 1000.0 AS p95_s
FROM r GROUP BY label
)
SELECT s.label, s.n, s.min_s, s.max_s, s.avg_s, s.std_s, s.avg_bytes,
       coalesce(p.p85_s, 0.0) AS p85_s, coalesce(p.p90_s, 0.0) AS p90_s, coalesce(p.p95_s, 0.0) AS p95_s
FROM stats s LEFT JOIN pct p ON s.label IS NOT DISTINCT FROM p.label
