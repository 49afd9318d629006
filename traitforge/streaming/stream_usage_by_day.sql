SELECT uid, use_date, (isodow(use_date) - 1)::INTEGER AS weekday_no,
    coalesce(sum(duration), 0)::BIGINT AS total_duration, count(*) AS n_rows,
    count(DISTINCT appid) AS n_apps
FROM app_usage
WHERE use_date IS NOT NULL
GROUP BY ALL
