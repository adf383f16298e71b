-- Statistics per known script and label over successful transactions.
WITH tx1 AS (SELECT DISTINCT tx_id, script_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT tx_id, step_id, step, label, time_active, bytes FROM step),
a AS (
  SELECT sc.script_id, label, min(sc.script_name) AS script_name, count(time_active) AS n, min(time_active) AS mn,
         max(time_active) AS mx, sum(time_active) AS sm, stddev_pop(time_active) AS sd,
         sum(bytes) AS bs, count(bytes) AS bn
  FROM st JOIN tx1 ON st.tx_id = tx1.tx_id JOIN scripts sc ON sc.script_id = tx1.script_id
  GROUP BY sc.script_id, label
)
SELECT script_id, label, script_name, n,
       CAST(sign(mn) * ((2 * abs(mn) + 100) // 200) AS DOUBLE) / 10 AS min_s,
       CAST(sign(mx) * ((2 * abs(mx) + 100) // 200) AS DOUBLE) / 10 AS max_s,
       CASE WHEN n > 0 THEN CAST(sign(sm) * ((2 * abs(sm) + 100 * n) // (200 * n)) AS DOUBLE) / 10 END AS avg_s,
       round(sd / 1000.0, 1) AS std_s,
       CASE WHEN bn > 0 THEN CAST(sign(bs) * ((20 * abs(bs) + bn) // (2 * bn)) AS DOUBLE) / 10 END AS avg_bytes
FROM a
