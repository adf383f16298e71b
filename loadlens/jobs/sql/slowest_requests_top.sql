-- Request rows ranked by duration, ties kept at rank 100.
SELECT * FROM (
  SELECT rank() OVER (ORDER BY time_active DESC) AS rank, tx_id, step_id, path, url, time_active
  FROM requests WHERE time_active IS NOT NULL
) WHERE rank <= 100
