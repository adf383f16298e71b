-- Transactions per exact error message, all transactions.
SELECT err_msg, count(err_msg) AS err_count, count(*) AS n_tx
FROM (SELECT DISTINCT tx_id, err_msg FROM tx) GROUP BY err_msg
