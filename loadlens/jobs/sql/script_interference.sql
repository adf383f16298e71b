-- Slowdown of each label's steps by the number of other transactions of each script in flight at their start.
WITH t AS (SELECT DISTINCT tx_id, script_id, success, start_ts FROM tx),
s AS (SELECT DISTINCT tx_id, step_id, label, time_active, start_ts FROM step),
e AS (SELECT tx_id, max(start_ts + to_milliseconds(greatest(coalesce(time_active, 0), 0))) AS last FROM s GROUP BY tx_id),
f AS (SELECT t.tx_id, t.script_id, t.start_ts AS a, greatest(t.start_ts, coalesce(e.last, t.start_ts)) AS b
      FROM t LEFT JOIN e USING (tx_id) WHERE t.start_ts IS NOT NULL AND t.script_id IS NOT NULL),
k AS (SELECT s.* FROM s JOIN t USING (tx_id) WHERE t.success = 1 AND s.start_ts IS NOT NULL AND s.time_active IS NOT NULL),
c AS (SELECT k.tx_id, k.step_id, f.script_id, count(*) AS c FROM k JOIN f ON k.start_ts BETWEEN f.a AND f.b AND k.tx_id <> f.tx_id GROUP BY ALL),
p AS (SELECT DISTINCT k.label, c.script_id FROM k JOIN c USING (tx_id, step_id)),
r AS (SELECT k.label, p.script_id, k.time_active / 1000.0 AS y, coalesce(c.c, 0) AS c
      FROM k JOIN p ON k.label IS NOT DISTINCT FROM p.label LEFT JOIN c ON c.tx_id = k.tx_id AND c.step_id = k.step_id AND c.script_id = p.script_id)
SELECT label, script_id, count(*) AS n_steps, avg(c) AS avg_in_flight,
       CASE WHEN min(c) < max(c) THEN regr_slope(y, c) END AS slope_s,
       CASE WHEN min(c) < max(c) AND min(y) < max(y) THEN corr(y, c) END AS corr
FROM r GROUP BY label, script_id
