-- Stored API breakdown at stored precision.
SELECT label, path, round(avg_ms, 4) AS avg_ms, round(min_ms, 4) AS min_ms, round(max_ms, 4) AS max_ms, round(std_ms, 4) AS std_ms, round(avg_bytes, 4) AS avg_bytes
FROM (
-- API endpoints of steps 1-5 of successful transactions, per label and path,
-- request statistics half-up to 4 places, slowest first within a step.
WITH tx1 AS (SELECT DISTINCT tx_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT s.tx_id, s.step_id, s.step, s.label FROM step s JOIN tx1 ON s.tx_id = tx1.tx_id
       WHERE s.step IN (1, 2, 3, 4, 5)),
r AS (SELECT * FROM requests
      WHERE starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/app/api')),
j AS (SELECT st.label, st.step, r.path, r.time_active, r.bytes FROM r JOIN st ON r.tx_id = st.tx_id AND r.step_id = st.step_id),
agg AS (
  SELECT label, path, min(step) AS first_step, sum(time_active) AS sm, count(time_active) AS n,
         min(time_active) AS mn, max(time_active) AS mx, stddev_pop(time_active) AS sd,
         sum(bytes) AS bs, count(bytes) AS bn
  FROM j GROUP BY label, path
),
v AS (
  SELECT label, path, first_step,
         coalesce(CASE WHEN n > 0 THEN CAST(sign(sm) * ((20000 * abs(sm) + n) // (2 * n)) AS DOUBLE) / 10000 END, 0) AS avg_ms,
         coalesce(CAST(mn AS DOUBLE), 0) AS min_ms,
         coalesce(CAST(mx AS DOUBLE), 0) AS max_ms,
         coalesce(round(sd, 4), 0) AS std_ms,
         coalesce(CASE WHEN bn > 0 THEN CAST(sign(bs) * ((20000 * abs(bs) + bn) // (2 * bn)) AS DOUBLE) / 10000 END, 0) AS avg_bytes
  FROM agg
)
SELECT CAST(row_number() OVER (ORDER BY first_step NULLS FIRST, avg_ms DESC NULLS FIRST, label NULLS FIRST, path NULLS FIRST) AS INTEGER) AS position,
       label, path, avg_ms, min_ms, max_ms, std_ms, avg_bytes
FROM v
) AS report
