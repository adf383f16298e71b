-- Distinct transactions with success exactly 1.
SELECT DISTINCT tx_id, script_id, success, err_msg, start_ts FROM tx WHERE success = 1
