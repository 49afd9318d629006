WITH scores AS (
    SELECT uid::BIGINT AS uid, tag::INTEGER AS tag, column_name, count(DISTINCT value) AS score
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT uid, tag FROM risk_users WHERE tag IN (0, 1))
        LEFT JOIN operation_log USING (uid)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        day_no, time_of_day, mode_code, success, os, app_version, device1, device2,
        device_code1, device_code2, device_code3, mac1, mac2, ip1, ip2, ip1_sub, ip2_sub, wifi,
        geo_code
    ))
    GROUP BY ALL
), curve AS (
    SELECT *, row_number() OVER ranked AS score_rank,
        sum(tag) OVER ranked AS hits, sum(1 - tag) OVER ranked AS misses,
        sum(tag) OVER whole AS positives, sum(1 - tag) OVER whole AS negatives,
        rank() OVER (whole ORDER BY score)
            + (count(*) OVER (PARTITION BY column_name, score) - 1) / 2 AS middle_rank
    FROM scores
    WINDOW whole AS (PARTITION BY column_name),
        ranked AS (PARTITION BY column_name ORDER BY score DESC, uid)
)
SELECT column_name,
    (sum(middle_rank * tag) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc,
    CASE WHEN positives * negatives > 0 THEN (
        4 * first(hits ORDER BY abs(misses * 1000 - negatives), score_rank)
        + 3 * first(hits ORDER BY abs(misses * 1000 - 5 * negatives), score_rank)
        + 3 * first(hits ORDER BY abs(misses * 1000 - 10 * negatives), score_rank)
    ) / (10 * positives) END AS weighted_tpr
FROM curve
GROUP BY column_name, positives, negatives
