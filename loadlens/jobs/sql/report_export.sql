-- Rows written per report section.
SELECT 'overall' AS section, (SELECT count(*) FROM (WITH tx1 AS (SELECT DISTINCT tx_id, script_id FROM tx WHERE success = 1),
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
FROM agg a LEFT JOIN pct p ON a.label IS NOT DISTINCT FROM p.label) AS x) AS n_rows
UNION ALL SELECT 'errors', (SELECT count(*) FROM (WITH t AS (SELECT DISTINCT tx_id, script_id, success, err_msg FROM tx),
rows_ AS (
  SELECT t.err_msg, t.script_id AS tx_script_id, s.script_id, s.script_name
  FROM t JOIN scripts s ON t.script_id = s.script_id
  UNION ALL
  SELECT NULL, NULL, s.script_id, s.script_name FROM scripts s
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.script_id = s.script_id)
),
g AS (
  SELECT err_msg, count(err_msg) AS err_count, min(tx_script_id) AS script_id,
         min(script_name) AS any_name
  FROM rows_ GROUP BY err_msg
)
SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, err_msg NULLS FIRST) AS INTEGER) AS position,
       err_msg, err_count, script_id, name AS script_name
FROM (
  SELECT g.err_msg, g.err_count, g.script_id,
         CASE WHEN g.script_id IS NULL THEN g.any_name ELSE (SELECT s.script_name FROM scripts s WHERE s.script_id = g.script_id) END AS name
  FROM g
)) AS y)
UNION ALL SELECT 'breakdown', (SELECT count(*) FROM (WITH sample AS (
  SELECT t.script_id, min(t.tx_id) AS tx_id FROM tx t JOIN scripts s ON s.script_id = t.script_id
  WHERE t.success = 1 GROUP BY t.script_id
),
st AS (SELECT DISTINCT s.tx_id, s.step_id, s.label, sm.script_id FROM step s JOIN sample sm ON s.tx_id = sm.tx_id),
rows_ AS (
  SELECT st.label, r.path, r.url, st.tx_id, r.time_active, st.script_id, sc.script_name
  FROM st LEFT JOIN requests r ON r.tx_id = st.tx_id AND r.step_id = st.step_id
  JOIN scripts sc ON sc.script_id = st.script_id
)
SELECT CAST(row_number() OVER (ORDER BY script_name NULLS FIRST, tx_id NULLS FIRST, label NULLS FIRST, path NULLS FIRST,
                                     url NULLS FIRST, time_active NULLS FIRST) AS INTEGER) AS position,
       label, path, url, tx_id, time_active, script_id, script_name
FROM rows_) AS z)
