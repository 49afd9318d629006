WITH pairs AS (
    SELECT 'operation' AS log_name, split, uid, link, value, 'day_no' AS column_name, day_no AS x
    FROM operation_log UNPIVOT INCLUDE NULLS (value FOR link IN (ip1, mac1, mac2))
    UNION ALL
    SELECT 'transaction', split, uid, link, value, column_name, x
    FROM (
        FROM transaction_log UNPIVOT INCLUDE NULLS (value FOR link IN (merchant, ip1, mac1))
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (day_no, trans_amt, bal))
), per_value AS (
    SELECT log_name, split, link, value, column_name, max(x) AS x_max, min(x) AS x_min,
        coalesce(sum(x), 0) AS x_sum, avg(x) AS x_mean, stddev_samp(x) AS x_std
    FROM pairs
    GROUP BY ALL
)
SELECT log_name, split, uid, link, column_name, avg(x_max) AS avg_max, avg(x_min) AS avg_min,
    avg(x_sum) AS avg_sum, avg(x_mean) AS avg_mean, avg(x_std) AS avg_std
FROM pairs LEFT JOIN per_value USING (log_name, split, link, value, column_name)
GROUP BY ALL
