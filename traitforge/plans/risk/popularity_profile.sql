WITH cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub,
        app_version, wifi
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub, acc_id1,
        acc_id2, acc_id3
    ))
), degrees AS (
    SELECT log_name, split, link, value, count(*) AS n_rows, count(DISTINCT uid) AS n_users
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
), events AS (
    SELECT log_name, uid, link, n_users,
        count(n_users) OVER (PARTITION BY log_name, uid, link, n_users) AS frequency
    FROM cells LEFT JOIN degrees USING (log_name, split, link, value)
)
SELECT log_name, uid, link, first(n_users ORDER BY frequency DESC, n_users) AS mode_users,
    max(n_users) AS max_users, avg(n_users) AS mean_users, stddev_samp(n_users) AS std_users,
    median(n_users) AS median_users
FROM events
GROUP BY ALL
