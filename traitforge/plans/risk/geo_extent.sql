WITH events AS (
    SELECT 'operation' AS log_name, uid, geo_code FROM operation_log
    UNION ALL
    SELECT 'transaction', uid, geo_code FROM transaction_log
), bits AS (
    SELECT geo_code, bit_no, (
        (instr('0123456789bcdefghjkmnpqrstuvwxyz', geo_code[bit_no // 5 + 1]) - 1)
        >> (4 - bit_no % 5)
    ) & 1 AS bit
    FROM (
        SELECT geo_code, unnest(range(5 * length(geo_code))) AS bit_no
        FROM (SELECT DISTINCT geo_code FROM events)
        WHERE regexp_full_match(geo_code, '[0-9b-hjkmnp-z]{1,12}')
    )
), centres AS (
    SELECT geo_code,
        sum((2 * bit - 1) * 45 / pow(2, bit_no // 2)) FILTER (bit_no % 2 = 1) AS latitude,
        sum((2 * bit - 1) * 90 / pow(2, bit_no // 2)) FILTER (bit_no % 2 = 0) AS longitude
    FROM bits
    GROUP BY geo_code
)
SELECT log_name, uid, count(latitude) AS n_positions,
    max(latitude) AS lat_max, min(latitude) AS lat_min, lat_max - lat_min AS lat_range,
    stddev_samp(latitude) AS lat_std,
    max(longitude) AS lon_max, min(longitude) AS lon_min, lon_max - lon_min AS lon_range,
    stddev_samp(longitude) AS lon_std
FROM events LEFT JOIN centres USING (geo_code)
GROUP BY log_name, uid
