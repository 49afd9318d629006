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
SELECT device_id, sex || '-' || age AS sex_age,
    CASE WHEN sex_age IS NOT NULL THEN dense_rank() OVER (ORDER BY sex_age NULLS LAST) - 1
        END::INTEGER AS class_no,
    len(string_split(apps, ','))::INTEGER AS n_apps,
    CASE WHEN apps IS NOT NULL THEN coalesce(weight_sum, 0) END AS tfidf_sum
FROM device_labels
LEFT JOIN device_apps USING (device_id)
LEFT JOIN (SELECT device_id, sum(weight) AS weight_sum FROM weights GROUP BY ALL) USING (device_id)
