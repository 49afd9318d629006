WITH timed AS (
    SELECT *, CASE WHEN digits <= 23 THEN digits END AS hour FROM (
        SELECT *, try_cast(regexp_extract(time_of_day, '^([0-9]{1,2}):', 1) AS INTEGER) AS digits
        FROM operation_log
    )
), bits AS (
    SELECT geo_code, bit_no, (
        (instr('0123456789bcdefghjkmnpqrstuvwxyz', geo_code[bit_no // 5 + 1]) - 1)
        >> (4 - bit_no % 5)
    ) & 1 AS bit
    FROM (
        SELECT geo_code, unnest(range(5 * length(geo_code))) AS bit_no
        FROM (SELECT DISTINCT geo_code FROM operation_log)
        WHERE regexp_full_match(geo_code, '[0-9b-hjkmnp-z]{1,12}')
    )
), centres AS (
    SELECT geo_code,
        sum((2 * bit - 1) * 45 / pow(2, bit_no // 2)) FILTER (bit_no % 2 = 1) AS latitude,
        sum((2 * bit - 1) * 90 / pow(2, bit_no // 2)) FILTER (bit_no % 2 = 0) AS longitude
    FROM bits
    GROUP BY geo_code
)
SELECT uid, split, day_no, time_of_day, geo_code, hour AS hour_no,
        CASE WHEN hour = 23 OR hour <= 6 THEN 0 WHEN hour <= 11 THEN 1 WHEN hour <= 13 THEN 3
            WHEN hour <= 17 THEN 4 WHEN hour <= 22 THEN 5 END AS day_part,
        latitude, longitude, left(geo_code, 2) AS geo_cell, split_part(device2, ' ', 1) AS brand,
        coalesce(split_part(app_version, '.', 1), '-1') AS major_version,
        (mac1 IS NOT DISTINCT FROM 'ffffffffffffffff')::INTEGER AS flag_mac1,
        (mac2 IS NOT DISTINCT FROM 'ffffffffffffffff')::INTEGER AS flag_mac2,
        (device_code3 IS NOT DISTINCT FROM '0000000000000000')::INTEGER AS flag_device_code3
FROM timed LEFT JOIN centres USING (geo_code)
