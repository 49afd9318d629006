WITH days AS (
    SELECT uid, use_date, coalesce(sum(duration), 0)::BIGINT AS total
    FROM app_usage WHERE use_date IS NOT NULL GROUP BY ALL
), apps AS (
    SELECT uid, appid, coalesce(sum(duration), 0)::BIGINT AS total
    FROM app_usage WHERE appid IS NOT NULL GROUP BY ALL
), per_day AS (
    SELECT uid, count(*) AS n, avg(total) AS mean, max(total) AS most,
        list({'weekday': isodow(use_date), 'total': total}) AS listed
    FROM days GROUP BY ALL
), per_app AS (
    SELECT uid, count(*) AS n, avg(total) AS mean, max(total) AS most FROM apps GROUP BY ALL
)
SELECT uid, age,
    coalesce(d.n, 0) AS n_days, coalesce(d.mean, 0) AS day_mean, coalesce(d.most, 0) AS day_max,
    coalesce(a.n, 0) AS n_apps, coalesce(a.mean, 0) AS app_mean, coalesce(a.most, 0) AS app_max,
    [coalesce(list_sum([x.total FOR x IN listed IF x.weekday = w]), 0)::BIGINT FOR w IN range(1, 8)]
        AS weekday_totals
FROM age_users LEFT JOIN per_day d USING (uid) LEFT JOIN per_app a USING (uid)
