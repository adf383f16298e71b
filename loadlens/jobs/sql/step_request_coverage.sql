-- Share of step time with a request running: moments at which coverage starts or ends, counted per step.
WITH s AS (SELECT DISTINCT tx_id, step_id, label, time_active, epoch_us(start_ts) AS a
           FROM step WHERE start_ts IS NOT NULL AND time_active > 0 AND tx_id IN (SELECT tx_id FROM tx WHERE success = 1)),
q AS (SELECT tx_id, step_id, greatest(a, b) AS b, least(a + s.time_active * 1000, b + r.time_active * 1000) AS e
      FROM s JOIN (SELECT tx_id, step_id, time_active, epoch_us(start_ts) AS b
                   FROM requests WHERE start_ts IS NOT NULL AND time_active > 0) r USING (tx_id, step_id)
      WHERE b < a + s.time_active * 1000 AND b + r.time_active * 1000 > a),
p AS (SELECT tx_id, step_id, b AS moment, 1 AS d FROM q UNION ALL SELECT tx_id, step_id, e, -1 FROM q),
o AS (SELECT tx_id, step_id, moment, sum(sum(d)) OVER w AS n_open, lead(moment) OVER w - moment AS len FROM p GROUP BY tx_id, step_id, moment
      WINDOW w AS (PARTITION BY tx_id, step_id ORDER BY moment)),
c AS (SELECT tx_id, step_id, sum(len) AS covered FROM o WHERE n_open > 0 GROUP BY tx_id, step_id)
SELECT label, count(*) AS n_steps, CAST(sum(time_active) AS DOUBLE) / count(*) / 1000 AS avg_s,
       CAST(sum(coalesce(covered, 0)) AS DOUBLE) / count(*) / 1000000 AS avg_covered_s,
       CAST(sum(coalesce(covered, 0)) AS DOUBLE) / (sum(time_active) * 1000) AS covered_share
FROM s LEFT JOIN c USING (tx_id, step_id) GROUP BY label
