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
)
SELECT log_name, split, uid, centre, neighbour,
    coalesce(sum(n), 0)::BIGINT AS fanout_sum, max(n) AS fanout_max, avg(n) AS fanout_mean
FROM (SELECT DISTINCT * EXCLUDE (neighbour_value) FROM pairs)
LEFT JOIN fanouts USING (log_name, split, centre, neighbour, centre_value)
GROUP BY ALL
