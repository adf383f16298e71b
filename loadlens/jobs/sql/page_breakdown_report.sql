-- Steps and requests of the lowest successful transaction of each known script.
WITH sample AS (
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
FROM rows_
