SELECT uid, appid, coalesce(sum(duration), 0)::BIGINT AS total_duration,
    coalesce(sum(times), 0)::BIGINT AS total_times, count(*) AS n_rows, max(use_date) AS last_date
FROM app_usage
WHERE appid IS NOT NULL
GROUP BY ALL
