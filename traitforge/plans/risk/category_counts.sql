WITH timed_operations AS (
    SELECT *, CASE WHEN digits <= 23 THEN digits END AS hour FROM (
        SELECT *, try_cast(regexp_extract(time_of_day, '^([0-9]{1,2}):', 1) AS INTEGER) AS digits
        FROM operation_log
    )
), timed_transactions AS (
    SELECT *, CASE WHEN digits <= 23 THEN digits END AS hour FROM (
        SELECT *, try_cast(regexp_extract(time_of_day, '^([0-9]{1,2}):', 1) AS INTEGER) AS digits
        FROM transaction_log
    )
), operations AS (
    SELECT *,
        CASE WHEN hour = 23 OR hour <= 6 THEN 0 WHEN hour <= 11 THEN 1 WHEN hour <= 13 THEN 3
            WHEN hour <= 17 THEN 4 WHEN hour <= 22 THEN 5 END AS day_part,
        (mac1 IS NOT DISTINCT FROM 'ffffffffffffffff')::INTEGER AS flag_mac1,
        (mac2 IS NOT DISTINCT FROM 'ffffffffffffffff')::INTEGER AS flag_mac2,
        (device_code3 IS NOT DISTINCT FROM '0000000000000000')::INTEGER AS flag_device_code3
    FROM timed_operations
), transactions AS (
    SELECT *,
        CASE WHEN hour = 23 OR hour <= 6 THEN 0 WHEN hour <= 11 THEN 1 WHEN hour <= 13 THEN 3
            WHEN hour <= 17 THEN 4 WHEN hour <= 22 THEN 5 END AS day_part,
        (mac1 IS NOT DISTINCT FROM 'ffffffffffffffff')::INTEGER AS flag_mac1,
        (bal IS NOT DISTINCT FROM 100)::INTEGER AS flag_bal
    FROM timed_transactions
), cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, attribute, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operations)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        hour, day_part, flag_mac1, success, os, flag_mac2, flag_device_code3
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, attribute, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transactions)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        hour, day_part, flag_mac1, channel, amt_src1, trans_type1, trans_type2, market_type,
        flag_bal
    ))
)
SELECT log_name, uid, attribute, value AS category, count(*) AS n_rows
FROM cells
WHERE value IS NOT NULL
GROUP BY ALL
