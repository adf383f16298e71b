-- Share of transactions per UTC hour that did not succeed.
SELECT date_trunc('hour', start_ts AT TIME ZONE 'UTC') AS hour, count(*) AS n_tx,
       count(*) FILTER (WHERE success = 1) AS n_success,
       (count(*) - count(*) FILTER (WHERE success = 1)) / count(*) AS error_rate
FROM (SELECT DISTINCT tx_id, success, start_ts FROM tx) WHERE start_ts IS NOT NULL GROUP BY 1
