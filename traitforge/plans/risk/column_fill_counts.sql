WITH cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        day_no, time_of_day, mode_code, success, os, app_version, device1, device2,
        device_code1, device_code2, device_code3, mac1, mac2, ip1, ip2, ip1_sub, ip2_sub, wifi,
        geo_code
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        day_no, time_of_day, trans_amt, bal, channel, trans_type1, trans_type2, market_type,
        amt_src1, amt_src2, merchant, acc_id1, acc_id2, acc_id3, code1, code2, market_code,
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub, geo_code
    ))
)
SELECT log_name, split, uid, column_name,
    count(*) AS n_rows, count(value) AS n_filled, count(DISTINCT value) AS n_distinct
FROM cells
GROUP BY ALL
