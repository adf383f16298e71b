-- Step durations by the number of transactions in flight when the step started.
WITH t AS (SELECT DISTINCT tx_id, success, start_ts FROM tx),
s AS (SELECT DISTINCT tx_id, step_id, label, time_active, start_ts FROM step),
e AS (SELECT tx_id, max(start_ts + to_milliseconds(greatest(coalesce(time_active, 0), 0))) AS last FROM s GROUP BY tx_id),
f AS (SELECT t.start_ts AS a, greatest(t.start_ts, coalesce(e.last, t.start_ts)) AS b FROM t LEFT JOIN e USING (tx_id) WHERE t.start_ts IS NOT NULL),
m AS (SELECT moment, count(*) AS load FROM (SELECT DISTINCT start_ts AS moment FROM s) JOIN f ON moment BETWEEN a AND b GROUP BY moment),
l AS (SELECT s.label, coalesce(m.load, 0) AS load, s.time_active, t.success
      FROM s JOIN t USING (tx_id) LEFT JOIN m ON m.moment = s.start_ts WHERE s.start_ts IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY label, load ORDER BY time_active NULLS LAST) - 1 AS below,
             count(*) OVER (PARTITION BY label, load) AS n FROM l)
SELECT label, load, count(*) AS n_steps, count(*) FILTER (WHERE success = 0) AS n_failed,
       avg(time_active / 1000.0) FILTER (WHERE success = 1) AS avg_s,
       coalesce(min(time_active) FILTER (WHERE below * 100 > 90 * n), 0) / 1000.0 AS p90_s
FROM r GROUP BY label, load
