SELECT uid, op_rows, trans_rows, op_rows - trans_rows AS row_diff,
    (op_rows + 0.1::DOUBLE) / (trans_rows + 0.1::DOUBLE) AS row_ratio
FROM (SELECT uid, count(*) AS op_rows FROM operation_log GROUP BY uid)
FULL JOIN (SELECT uid, count(*) AS trans_rows FROM transaction_log GROUP BY uid) USING (uid)
