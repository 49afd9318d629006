WITH held AS (
    SELECT uid, list(DISTINCT category) AS categories
    FROM (SELECT uid, unnest(string_split(apps, '#')) AS appid FROM user_apps)
    JOIN app_categories USING (appid)
    WHERE category IS NOT NULL
    GROUP BY uid
), users AS (
    SELECT uid, coalesce(categories, []) AS own, (
        SELECT coalesce(list(DISTINCT category ORDER BY category), [])
        FROM app_categories
        WHERE category IS NOT NULL
    ) AS known
    FROM user_apps LEFT JOIN held USING (uid)
)
SELECT uid, [list_contains(own, category)::INTEGER FOR category IN known] AS flags,
    len(own)::INTEGER AS n_categories
FROM users
