-- Stored legacy summary: the step summary rows at stored precision.
SELECT label, n, round(min_s, 4) AS min_s, round(max_s, 4) AS max_s, round(avg_s, 4) AS avg_s, round(p85_s, 4) AS p85_s, round(p90_s, 4) AS p90_s, round(p95_s, 4) AS p95_s, round(std_s, 4) AS std_s, round(avg_bytes, 4) AS avg_bytes
FROM (
-- Legacy summary: successful transactions of any script, missing statistics
-- as 0, percentiles over all step rows, in step order.
WITH tx1 AS (SELECT DISTINCT tx_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT tx_id, step_id, step, label, time_active, bytes FROM step),
j AS (SELECT st.* FROM st JOIN tx1 ON st.tx_id = tx1.tx_id),
agg AS (
  SELECT label, min(step) AS first_step, count(time_active) AS n,
         min(time_active) AS mn, max(time_active) AS mx, sum(time_active) AS sm,
         stddev_pop(time_active) AS sd, sum(bytes) AS bs, count(bytes) AS bn
  FROM j GROUP BY label
),
ranked AS (
  SELECT label, time_active,
         rank() OVER (PARTITION BY label ORDER BY time_active NULLS LAST) - 1 AS below,
         count(*) OVER (PARTITION BY label) AS m
  FROM (SELECT DISTINCT tx_id, step_id, label, time_active FROM step)
),
pct AS (
  SELECT label,
         min(CASE WHEN time_active IS NOT NULL AND below * 100 > 85 * m THEN time_active END) AS p85,
         min(CASE WHEN time_active IS NOT NULL AND below * 100 > 90 * m THEN time_active END) AS p90,
         min(CASE WHEN time_active IS NOT NULL AND below * 100 > 95 * m THEN time_active END) AS p95
  FROM ranked GROUP BY label
)
SELECT CAST(row_number() OVER (ORDER BY a.first_step NULLS FIRST, a.label NULLS FIRST) AS INTEGER) AS position,
       a.label, a.n,
       coalesce(CAST(sign(a.mn) * ((2 * abs(a.mn) + 100) // 200) AS DOUBLE) / 10, 0) AS min_s,
       coalesce(CAST(sign(a.mx) * ((2 * abs(a.mx) + 100) // 200) AS DOUBLE) / 10, 0) AS max_s,
       coalesce(CASE WHEN a.n > 0 THEN CAST(sign(a.sm) * ((2 * abs(a.sm) + 100 * a.n) // (200 * a.n)) AS DOUBLE) / 10 END, 0) AS avg_s,
       coalesce(p.p85, 0) / 1000.0 AS p85_s,
       coalesce(p.p90, 0) / 1000.0 AS p90_s,
       coalesce(p.p95, 0) / 1000.0 AS p95_s,
       coalesce(round(a.sd / 1000.0, 1), 0) AS std_s,
       coalesce(CASE WHEN a.bn > 0 THEN CAST(sign(a.bs) * ((20 * abs(a.bs) + a.bn) // (2 * a.bn)) AS DOUBLE) / 10 END, 0) AS avg_bytes
FROM agg a LEFT JOIN pct p ON a.label IS NOT DISTINCT FROM p.label
) AS report
