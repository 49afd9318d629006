WITH words AS (
    SELECT uid, token, count(*) AS n_times
    FROM (
        SELECT uid, unnest(regexp_extract_all(lower(apps), '[\pL\pN_]{2,}')) AS token
        FROM user_apps
    )
    GROUP BY ALL
)
SELECT uid, token, dense_rank() OVER (ORDER BY token) - 1 AS token_no, n_times FROM words
