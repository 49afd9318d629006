WITH events AS (
    SELECT 'operation' AS log_name, * FROM operation_log
    UNION ALL BY NAME
    SELECT 'transaction' AS log_name, * FROM transaction_log
), counts AS (
    SELECT log_name, split, count(*) AS n_rows, count(DISTINCT uid) AS n_users,
        count(*) FILTER (day_no IS NULL) AS n_no_day,
        count(*) - count(*) FILTER (
            try_cast(regexp_extract(time_of_day, '^([0-9]{1,2}):', 1) AS INTEGER) <= 23
        ) AS n_bad_time,
        count(*) FILTER (NOT regexp_full_match(geo_code, '[0-9b-hjkmnp-z]{1,12}')) AS n_bad_geo
    FROM events
    GROUP BY ALL
), distinct_rows AS (
    SELECT log_name, split, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM events) GROUP BY ALL
), matched AS (
    SELECT log_name, split, count(DISTINCT uid) AS n_matched
    FROM events JOIN risk_users USING (uid, split)
    GROUP BY ALL
), listed AS (
    SELECT split, count(*) AS n_listed FROM risk_users GROUP BY ALL
)
SELECT log_name, split, n_rows, n_users, n_rows - n_distinct AS n_repeats,
    n_users - coalesce(n_matched, 0) AS n_unlisted_users,
    coalesce(n_listed, 0) - coalesce(n_matched, 0) AS n_silent_users,
    n_no_day, n_bad_time, n_bad_geo
FROM counts
JOIN distinct_rows USING (log_name, split)
LEFT JOIN matched USING (log_name, split)
LEFT JOIN listed USING (split)
