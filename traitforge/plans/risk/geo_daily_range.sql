WITH events AS (
    SELECT 'operation' AS log_name, uid, day_no, geo_code FROM operation_log
    UNION ALL
    SELECT 'transaction', uid, day_no, geo_code FROM transaction_log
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
), days AS (
    SELECT log_name, uid, day_no,
        max(latitude) - min(latitude) AS lat, max(longitude) - min(longitude) AS lon
    FROM events JOIN centres USING (geo_code)
    WHERE day_no IS NOT NULL
    GROUP BY ALL
)
SELECT log_name, uid, count(day_no) AS n_days,
    max(lat) AS lat_max, avg(lat) AS lat_mean, stddev_samp(lat) AS lat_std,
    max(lon) AS lon_max, avg(lon) AS lon_mean, stddev_samp(lon) AS lon_std
FROM (SELECT DISTINCT log_name, uid FROM events) LEFT JOIN days USING (log_name, uid)
GROUP BY ALL
