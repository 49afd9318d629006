WITH cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub,
        app_version, wifi
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub,
        merchant, acc_id1, acc_id2, acc_id3
    ))
)
SELECT log_name, column_name, value AS shared_value,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows
FROM cells
WHERE value IS NOT NULL
GROUP BY ALL
HAVING train_rows > 0 AND test_rows > 0
