WITH events AS (
    SELECT 'operation' AS log_name, uid, time_of_day, device2, mac1, ip1_sub, geo_code
    FROM operation_log
    UNION ALL
    SELECT 'transaction', uid, time_of_day, device2, mac1, ip1_sub, geo_code
    FROM transaction_log
), timed AS (
    SELECT *, CASE WHEN digits <= 23 THEN digits END AS hour FROM (
        SELECT *, try_cast(regexp_extract(time_of_day, '^([0-9]{1,2}):', 1) AS INTEGER) AS digits
        FROM events
    )
), counts AS (
    SELECT log_name, uid, column_name, value, count(*) AS n_rows
    FROM (
        SELECT log_name, uid, hour::VARCHAR AS hour, device2, ip1_sub,
            nullif(mac1, 'ffffffffffffffff') AS mac1, left(geo_code, 2) AS geo_cell
        FROM timed
    ) UNPIVOT (value FOR column_name IN (hour, device2, mac1, ip1_sub, geo_cell))
    GROUP BY ALL
)
SELECT log_name, uid, column_name, first(value ORDER BY n_rows DESC,
        CASE WHEN column_name = 'hour' THEN value::INTEGER END, value) AS usual_value,
    max(n_rows) AS n_rows, max(n_rows) / sum(n_rows) AS share
FROM counts
GROUP BY log_name, uid, column_name
