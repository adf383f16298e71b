-- The overall section written by the live report job.
-- Flagship report: per label statistics of successful transactions of known
-- scripts (seconds, half-up to 1 place), percentiles by the rank rule over all
-- step rows of the label.
WITH tx1 AS (SELECT DISTINCT tx_id, script_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT tx_id, step_id, step, label, time_active, bytes FROM step),
j AS (
  SELECT st.label, st.time_active, st.bytes, sc.script_name
  FROM st JOIN tx1 ON st.tx_id = tx1.tx_id JOIN scripts sc ON sc.script_id = tx1.script_id
),
agg AS (
  SELECT label, min(script_name) AS script_name, count(time_active) AS n,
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
SELECT CAST(row_number() OVER (ORDER BY a.label NULLS FIRST) AS INTEGER) AS position,
       a.label, a.script_name, a.n,
       CAST(sign(a.mn) * ((2 * abs(a.mn) + 100) // 200) AS DOUBLE) / 10 AS min_s,
       CAST(sign(a.mx) * ((2 * abs(a.mx) + 100) // 200) AS DOUBLE) / 10 AS max_s,
       CASE WHEN a.n > 0 THEN CAST(sign(a.sm) * ((2 * abs(a.sm) + 100 * a.n) // (200 * a.n)) AS DOUBLE) / 10 END AS avg_s,
       round(a.sd / 1000.0, 1) AS std_s,
       CASE WHEN a.bn > 0 THEN CAST(sign(a.bs) * ((20 * abs(a.bs) + a.bn) // (2 * a.bn)) AS DOUBLE) / 10 END AS avg_bytes,
       coalesce(p.p85, 0) / 1000.0 AS p85_s,
       coalesce(p.p90, 0) / 1000.0 AS p90_s,
       coalesce(p.p95, 0) / 1000.0 AS p95_s
FROM agg a LEFT JOIN pct p ON a.label IS NOT DISTINCT FROM p.label
