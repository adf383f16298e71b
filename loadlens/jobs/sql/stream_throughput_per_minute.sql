-- Final result of the streamed load profile: transactions per UTC minute and script.
SELECT date_trunc('minute', start_ts AT TIME ZONE 'UTC') AS minute, script_id, count(*) AS n_started,
       count(*) FILTER (WHERE success = 1) AS n_success
FROM (SELECT DISTINCT tx_id, script_id, success, start_ts FROM tx) WHERE start_ts IS NOT NULL GROUP BY 1, 2
