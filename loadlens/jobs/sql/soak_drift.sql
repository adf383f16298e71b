-- Mean step time before and after 2026-03-05 12:00 UTC per label.
WITH tx1 AS (SELECT DISTINCT tx_id FROM tx WHERE success = 1),
st AS (SELECT DISTINCT s.tx_id, s.step_id, s.label, s.time_active, s.start_ts FROM step s JOIN tx1 ON s.tx_id = tx1.tx_id
       WHERE s.start_ts IS NOT NULL AND s.time_active IS NOT NULL),
h AS (SELECT label, time_active, (start_ts AT TIME ZONE 'UTC') < TIMESTAMP '2026-03-05 12:00:00' AS first FROM st),
a AS (SELECT label, count(*) FILTER (WHERE first) AS n_first, count(*) FILTER (WHERE NOT first) AS n_second,
             CAST(sum(time_active) FILTER (WHERE first) AS DOUBLE) / count(*) FILTER (WHERE first) / 1000.0 AS avg_first_s,
             CAST(sum(time_active) FILTER (WHERE NOT first) AS DOUBLE) / count(*) FILTER (WHERE NOT first) / 1000.0 AS avg_second_s
      FROM h GROUP BY label)
SELECT label, n_first, n_second, avg_first_s, avg_second_s,
       CASE WHEN avg_first_s <> 0 THEN avg_second_s / avg_first_s END AS ratio
FROM a
