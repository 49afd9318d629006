WITH cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub,
        geo_code, mac2, wifi
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub,
        geo_code, merchant, acc_id1, acc_id2, acc_id3
    ))
), degrees AS (
    SELECT log_name, split, link, value, count(*) AS n_rows, count(DISTINCT uid) AS n_users
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
), edges AS (
    SELECT log_name, split, uid, link, value, count(value) AS own FROM cells GROUP BY ALL
)
SELECT log_name, split, uid, link, sum(own)::BIGINT AS own_rows,
    coalesce(sum(n_rows), 0)::BIGINT AS rows_sum, coalesce(sum(n_users), 0)::BIGINT AS users_sum,
    max(n_users) AS users_max, avg(n_users) AS users_mean
FROM edges LEFT JOIN degrees USING (log_name, split, link, value)
GROUP BY ALL
