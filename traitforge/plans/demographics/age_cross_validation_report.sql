WITH words AS (
    SELECT uid, token, count(*) AS n_times
    FROM (
        SELECT uid, unnest(regexp_extract_all(lower(apps), '[\pL\pN_]{2,}')) AS token
        FROM user_apps
    )
    GROUP BY ALL
), labelled AS (
    SELECT uid, age, (row_number() OVER (PARTITION BY age ORDER BY uid) - 1)::INTEGER % 10 AS fold
    FROM age_users
    WHERE age BETWEEN 1 AND 6
), training AS (
    FROM (SELECT *, unnest(range(10)) AS model FROM labelled) WHERE fold <> model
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
    SELECT uid, unnest((SELECT list(DISTINCT fold) FROM labelled)) AS model FROM labelled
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
), folds AS (
    SELECT model AS fold, CASE WHEN model = fold THEN 'validation' ELSE 'train' END AS role,
        count(*) AS n_users, avg((label = age)::INTEGER) AS accuracy,
        avg(pow(label - age, 2)) AS label_mse, avg(-ln(greatest(p, 1e-15))) AS log_loss
    FROM (SELECT DISTINCT uid, model, label FROM posterior)
    JOIN labelled USING (uid)
    LEFT JOIN posterior USING (uid, model, label, age)
    GROUP BY 1, 2
)
FROM folds
UNION ALL
SELECT -1, role, NULL, avg(accuracy), avg(label_mse), avg(log_loss) FROM folds GROUP BY role
