WITH words AS (
    SELECT device_id, token, count(*) AS n_times
    FROM (
        SELECT device_id, unnest(regexp_extract_all(lower(apps), '[\pL\pN_]{2,}')) AS token
        FROM device_apps
    )
    GROUP BY ALL
), raw AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS n_lists,
        n_times * (ln((1 + (SELECT count(apps) FROM device_apps)) / (1 + n_lists)) + 1) AS tfidf
    FROM words
), weights AS (
    SELECT * EXCLUDE (tfidf),
        tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY device_id)) AS weight
    FROM raw
)
SELECT * FROM weights
