-- Labels of steps in successful transactions, by their smallest ordinal.
WITH tx1 AS (SELECT DISTINCT tx_id FROM tx WHERE success = 1),
a AS (SELECT s.label, min(s.step) AS first_step FROM step s JOIN tx1 ON s.tx_id = tx1.tx_id GROUP BY s.label)
SELECT CAST(row_number() OVER (ORDER BY first_step NULLS FIRST, label NULLS FIRST) AS INTEGER) AS position,
       label, first_step
FROM a
