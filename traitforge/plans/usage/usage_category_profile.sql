SELECT uid, category, coalesce(sum(duration), 0)::BIGINT AS total_duration,
    count(DISTINCT appid) AS n_apps, count(DISTINCT use_date) AS n_days
FROM app_usage JOIN (SELECT DISTINCT * FROM app_categories) USING (appid)
WHERE category IS NOT NULL
GROUP BY ALL
