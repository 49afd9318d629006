SELECT uid, 'day' AS rollup_name, strftime(use_date, '%Y-%m-%d') AS bucket,
    coalesce(sum(duration), 0)::BIGINT AS total_duration,
    coalesce(string_agg(DISTINCT appid, ' ' ORDER BY appid), '') AS app_list
FROM app_usage
WHERE use_date IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT uid, 'weekday', (isodow(use_date) - 1)::VARCHAR, coalesce(sum(duration), 0)::BIGINT, NULL
FROM app_usage
WHERE use_date IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT uid, 'app', appid, coalesce(sum(duration), 0)::BIGINT, NULL
FROM app_usage
WHERE appid IS NOT NULL
GROUP BY ALL
