WITH operations AS (
    SELECT *, row_number() OVER () AS row_no FROM operation_log
), transactions AS (
    SELECT *, row_number() OVER () AS row_no FROM transaction_log
), cells AS MATERIALIZED (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, row_no, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operations)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub,
        geo_code, mac2, wifi
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, row_no, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transactions)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub,
        geo_code, merchant, acc_id1, acc_id2, acc_id3
    ))
), pairs AS (
    SELECT DISTINCT log_name, a.split, a.uid, a.link AS centre, b.link AS neighbour,
        a.value AS centre_value, b.value AS neighbour_value
    FROM cells a JOIN cells b USING (log_name, row_no)
    WHERE a.link <> b.link
        AND regexp_matches(a.link, 'merchant|acc_id') = regexp_matches(b.link, 'merchant|acc_id')
        AND NOT (a.link LIKE 'device_code%' AND b.link LIKE 'device_code%')
        AND NOT (a.link = 'ip1' AND b.link = 'ip1_sub')
), fanouts AS (
    SELECT log_name, split, centre, neighbour, centre_value, count(DISTINCT neighbour_value) AS n
    FROM pairs
    GROUP BY ALL
), combinations AS (
    SELECT * EXCLUDE (uid), count(*) AS n FROM pairs GROUP BY ALL
), user_fanouts AS (
    SELECT log_name, split, uid, centre, neighbour,
        coalesce(sum(n), 0)::BIGINT AS fanout_sum, max(n) AS fanout_max, avg(n) AS fanout_mean
    FROM (SELECT DISTINCT * EXCLUDE (neighbour_value) FROM pairs)
    LEFT JOIN fanouts USING (log_name, split, centre, neighbour, centre_value)
    GROUP BY ALL
), user_combinations AS (
    SELECT log_name, split, uid, centre, neighbour, coalesce(sum(n), 0)::BIGINT AS users_sum
    FROM pairs
    LEFT JOIN combinations USING (log_name, split, centre, neighbour, centre_value, neighbour_value)
    GROUP BY ALL
), degrees AS (
    SELECT log_name, split, link, value, count(*) AS n_rows, count(DISTINCT uid) AS n_users
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
), user_degrees AS (
    SELECT log_name, split, uid, link, sum(own) AS cnt, coalesce(sum(n_rows), 0) AS rows_sum,
        coalesce(sum(n_users), 0) AS users_sum, max(n_users) AS users_max,
        avg(n_users) AS users_mean
    FROM (SELECT * EXCLUDE (row_no), count(value) AS own FROM cells GROUP BY ALL)
    LEFT JOIN degrees USING (log_name, split, link, value)
    GROUP BY ALL
), all_cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        day_no, time_of_day, mode_code, success, os, app_version, device1, device2,
        device_code1, device_code2, device_code3, mac1, mac2, ip1, ip1_sub, wifi, geo_code
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        day_no, time_of_day, trans_amt, bal, channel, trans_type1, trans_type2, market_type,
        amt_src1, amt_src2, merchant, acc_id1, acc_id2, acc_id3, code1, code2, market_code,
        device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub, geo_code
    ))
), features AS (
    SELECT log_name, split, uid, link || '_nunique' AS name, count(DISTINCT value)::DOUBLE AS x
    FROM all_cells
    GROUP BY ALL
    UNION ALL
    SELECT log_name, split, uid, link || '_' || figure, x
    FROM user_degrees
    UNPIVOT INCLUDE NULLS (x FOR figure IN (cnt, rows_sum, users_sum, users_max, users_mean))
    UNION ALL
    SELECT log_name, split, uid, neighbour || '_per_' || centre || replace(figure, 'fanout', ''), x
    FROM user_fanouts UNPIVOT INCLUDE NULLS (x FOR figure IN (fanout_sum, fanout_max, fanout_mean))
    UNION ALL
    SELECT log_name, split, uid, centre || '_to_' || neighbour || '_users', users_sum
    FROM user_combinations
), wanted AS (
    SELECT uid, split, unnest(
        (SELECT list(DISTINCT {'log_name': log_name, 'name': name}) FROM features),
        recursive := true
    )
    FROM risk_users
)
SELECT uid, CASE log_name WHEN 'operation' THEN 'op_' ELSE 'trans_' END || name AS feature,
    coalesce(x, -1) AS feature_value
FROM wanted LEFT JOIN features USING (log_name, split, uid, name)
