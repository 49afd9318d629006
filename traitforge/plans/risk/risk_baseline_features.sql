WITH timed AS (
    SELECT *, CASE WHEN digits <= 23 THEN digits END AS hour FROM (
        SELECT *, try_cast(regexp_extract(time_of_day, '^([0-9]{1,2}):', 1) AS INTEGER) AS digits
        FROM operation_log
    )
), operations AS (
    SELECT uid, split,
        max(day_no) AS op_day_max, min(day_no) AS op_day_min, avg(day_no) AS op_day_mean,
        max(hour) AS op_hour_max, min(hour) AS op_hour_min, avg(hour) AS op_hour_mean,
        count(mode_code) AS op_cnt,
        count(mode_code) FILTER (success = 0) AS op_fail_cnt,
        count(mode_code) FILTER (success = 1) AS op_success_cnt,
        count(DISTINCT mode_code) AS op_mode_code_nunique,
        count(DISTINCT os) AS op_os_nunique,
        count(DISTINCT app_version) AS op_app_version_nunique,
        count(DISTINCT device1) AS op_device1_nunique,
        count(DISTINCT device2) AS op_device2_nunique,
        count(DISTINCT device_code1) AS op_device_code1_nunique,
        count(DISTINCT device_code2) AS op_device_code2_nunique,
        count(DISTINCT device_code3) AS op_device_code3_nunique,
        count(DISTINCT mac1) AS op_mac1_nunique,
        count(DISTINCT mac2) AS op_mac2_nunique,
        count(DISTINCT ip1) AS op_ip1_nunique,
        count(DISTINCT ip2) AS op_ip2_nunique,
        count(DISTINCT ip1_sub) AS op_ip1_sub_nunique,
        count(DISTINCT ip2_sub) AS op_ip2_sub_nunique,
        count(DISTINCT wifi) AS op_wifi_nunique,
        count(DISTINCT geo_code) AS op_geo_code_nunique
    FROM timed
    GROUP BY ALL
), transactions AS (
    SELECT uid, split, count(channel) AS trans_cnt,
        count(DISTINCT channel) AS trans_channel_nunique,
        count(DISTINCT trans_type1) AS trans_trans_type1_nunique,
        count(DISTINCT trans_type2) AS trans_trans_type2_nunique,
        count(DISTINCT market_type) AS trans_market_type_nunique,
        count(DISTINCT merchant) AS trans_merchant_nunique,
        count(DISTINCT code1) AS trans_code1_nunique,
        count(DISTINCT code2) AS trans_code2_nunique,
        count(DISTINCT market_code) AS trans_market_code_nunique,
        count(DISTINCT acc_id1) AS trans_acc_id1_nunique,
        count(DISTINCT acc_id2) AS trans_acc_id2_nunique,
        count(DISTINCT acc_id3) AS trans_acc_id3_nunique,
        count(DISTINCT device1) AS trans_device1_nunique,
        count(DISTINCT device2) AS trans_device2_nunique,
        count(DISTINCT device_code1) AS trans_device_code1_nunique,
        count(DISTINCT device_code2) AS trans_device_code2_nunique,
        count(DISTINCT device_code3) AS trans_device_code3_nunique,
        count(DISTINCT mac1) AS trans_mac1_nunique,
        count(DISTINCT ip1) AS trans_ip1_nunique,
        count(DISTINCT ip1_sub) AS trans_ip1_sub_nunique,
        count(DISTINCT geo_code) AS trans_geo_code_nunique
    FROM transaction_log
    GROUP BY ALL
), cells AS (
    SELECT uid, split, name, value, count(day_no) AS n
    FROM transaction_log UNPIVOT (value FOR name IN (channel, trans_type2, market_type))
    GROUP BY ALL
), lists AS (
    SELECT uid, split, name, list(coalesce(n, 0) ORDER BY value) AS counts
    FROM (SELECT DISTINCT uid, split, name FROM cells)
    JOIN (SELECT DISTINCT name, value FROM cells) USING (name)
    LEFT JOIN cells USING (uid, split, name, value)
    GROUP BY ALL
), arrays AS (
    SELECT uid, split,
        first(counts) FILTER (name = 'channel') AS trans_channel_counts,
        first(counts) FILTER (name = 'trans_type2') AS trans_trans_type2_counts,
        first(counts) FILTER (name = 'market_type') AS trans_market_type_counts
    FROM lists
    GROUP BY ALL
)
SELECT *
FROM risk_users
LEFT JOIN operations USING (uid, split)
LEFT JOIN transactions USING (uid, split)
LEFT JOIN arrays USING (uid, split)
