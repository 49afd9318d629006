WITH cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        day_no
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        day_no, trans_amt, bal
    ))
), centred AS (
    SELECT *, value::BIGINT AS x,
        x - avg(x) OVER (PARTITION BY log_name, split, uid, column_name) AS deviation
    FROM cells
), profiles AS (
    SELECT log_name, split, uid, column_name, count(x) AS n_values,
        count(DISTINCT x) AS n_distinct, max(x) AS max_value, min(x) AS min_value,
        coalesce(sum(x), 0)::BIGINT AS sum_value, avg(x) AS mean_value,
        median(x::DOUBLE) AS median_value, stddev_samp(x) AS std_value,
        avg(pow(deviation, 3)) / pow(avg(pow(deviation, 2)), 1.5)
            * sqrt(n_values * (n_values - 1)) / (n_values - 2) AS skew
    FROM centred
    GROUP BY log_name, split, uid, column_name
)
SELECT * EXCLUDE (skew),
    CASE WHEN n_values < 3 THEN NULL WHEN n_distinct = 1 OR abs(skew) < 1e-7 THEN 0 ELSE skew END
        AS skew_value
FROM profiles
