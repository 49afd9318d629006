WITH timed AS (
    SELECT *, CASE WHEN digits <= 23 THEN digits END AS hour FROM (
        SELECT *, try_cast(regexp_extract(time_of_day, '^([0-9]{1,2}):', 1) AS INTEGER) AS digits
        FROM operation_log
    )
)
SELECT split, uid, count(*) AS n_rows,
    count(mode_code) FILTER (success = 0) AS n_failed,
    count(mode_code) FILTER (success = 1) AS n_succeeded,
    min(day_no) AS first_day, max(day_no) AS last_day, avg(hour) AS mean_hour,
    count(DISTINCT ip1) AS n_ips, count(DISTINCT device1) AS n_devices
FROM timed
GROUP BY ALL
