WITH operations AS (
    SELECT *, uid AS owner, row_number() OVER () AS row_no FROM operation_log
), transactions AS (
    SELECT *, uid AS owner, row_number() OVER () AS row_no FROM transaction_log
), cells AS MATERIALIZED (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, row_no, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operations)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        owner, day_no, time_of_day, mode_code, success, os, app_version, device1, device2,
        device_code1, device_code2, device_code3, mac1, mac2, ip1, ip2, ip1_sub, ip2_sub, wifi,
        geo_code
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, row_no, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transactions)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        owner, day_no, time_of_day, trans_amt, bal, channel, trans_type1, trans_type2,
        market_type, amt_src1, amt_src2, merchant, acc_id1, acc_id2, acc_id3, code1, code2,
        market_code, device1, device2, device_code1, device_code2, device_code3, mac1, ip1,
        ip1_sub, geo_code
    ))
), pairs AS (
    SELECT log_name, via.split, via.uid, via.link, via.value,
        replace(other.link, 'owner', 'uid') AS column_name, other.value AS other_value
    FROM cells via JOIN cells other USING (log_name, row_no)
    WHERE via.link IN ('merchant', 'ip1', 'mac1', 'mac2', 'geo_code') AND other.link <> via.link
        AND NOT (via.link = 'geo_code' AND other.link IN ('day_no', 'trans_amt', 'bal'))
), contents AS (
    SELECT log_name, split, link, value, column_name,
        count(other_value) AS n_filled, count(DISTINCT other_value) AS n_distinct
    FROM pairs
    GROUP BY ALL
)
SELECT log_name, split, uid, link, column_name,
    coalesce(sum(n_filled), 0)::BIGINT AS count_sum,
    coalesce(sum(n_distinct), 0)::BIGINT AS distinct_sum
FROM pairs LEFT JOIN contents USING (log_name, split, link, value, column_name)
GROUP BY ALL
