WITH words AS (
    SELECT uid, token, count(*) AS n_times
    FROM (
        SELECT uid, unnest(regexp_extract_all(lower(apps), '[\pL\pN_]{2,}')) AS token
        FROM user_apps
    )
    GROUP BY ALL
), labelled AS (
    SELECT uid, age, (row_number() OVER (PARTITION BY age ORDER BY uid) - 1)::INTEGER % 5 AS fold
    FROM age_users
    WHERE age BETWEEN 1 AND 6
), training AS (
    FROM (SELECT *, unnest(range(5)) AS model FROM labelled) WHERE fold <> model
), classes AS (
    SELECT model, age, count(DISTINCT uid) AS n_users, coalesce(sum(n_times), 0) AS n_words,
        (SELECT count(DISTINCT token) FROM words) AS vocabulary
    FROM training LEFT JOIN words USING (uid)
    GROUP BY model, age
), seen AS (
    SELECT model, age, token, sum(n_times) AS n_seen
    FROM training JOIN words USING (uid)
    GROUP BY ALL
), asked AS (
    SELECT uid, unnest(CASE WHEN fold IS NULL THEN range(5) ELSE [fold] END) AS model
    FROM age_users LEFT JOIN labelled USING (uid)
), evidence AS (
    SELECT uid, model, age, ln(n_users) + coalesce(
        sum(n_times * ln((coalesce(n_seen, 0) + 1) / (n_words + vocabulary))), 0
    ) AS log_joint
    FROM asked
    JOIN classes USING (model)
    LEFT JOIN words USING (uid)
    LEFT JOIN seen USING (model, age, token)
    GROUP BY uid, model, age, n_users
), odds AS (
    SELECT *, exp(log_joint - max(log_joint) OVER (PARTITION BY uid, model)) AS ratio FROM evidence
), posterior AS (
    SELECT uid, model, age, ratio / sum(ratio) OVER scored AS p,
        min(age) FILTER (ratio > 1 - 1e-11) OVER scored AS label
    FROM odds
    WINDOW scored AS (PARTITION BY uid, model)
), labels AS (
    SELECT uid, avg(label) AS mean_label, count(*) AS n_models
    FROM (SELECT DISTINCT uid, model, label FROM posterior)
    GROUP BY uid
), means AS (
    SELECT uid, age, mean_label, sum(p / n_models) AS p
    FROM posterior JOIN labels USING (uid)
    GROUP BY ALL
)
SELECT uid, fold,
    coalesce(max(p) FILTER (age = 1 AND p >= 1e-100), 0) AS p_1,
    coalesce(max(p) FILTER (age = 2 AND p >= 1e-100), 0) AS p_2,
    coalesce(max(p) FILTER (age = 3 AND p >= 1e-100), 0) AS p_3,
    coalesce(max(p) FILTER (age = 4 AND p >= 1e-100), 0) AS p_4,
    coalesce(max(p) FILTER (age = 5 AND p >= 1e-100), 0) AS p_5,
    coalesce(max(p) FILTER (age = 6 AND p >= 1e-100), 0) AS p_6,
    mean_label
FROM means LEFT JOIN (SELECT uid, fold FROM labelled) USING (uid)
GROUP BY ALL
