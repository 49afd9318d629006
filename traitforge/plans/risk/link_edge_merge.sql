SELECT split, uid, link, link_value,
    count(*) AS n_rows, min(day_no) AS first_day, max(day_no) AS last_day
FROM operation_log UNPIVOT (link_value FOR link IN (
    device1, device2, device_code1, device_code2, device_code3, mac1, ip1, ip1_sub, geo_code,
    mac2, wifi
))
GROUP BY ALL
