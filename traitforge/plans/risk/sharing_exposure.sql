WITH cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        ip1, mac1, device1, ip1_sub, wifi
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, link, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR link IN (
        ip1, mac1, device1, ip1_sub
    ))
), degrees AS (
    SELECT log_name, split, link, value, count(*) AS n_rows, count(DISTINCT uid) AS n_users
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
), exposure AS (
    SELECT log_name, split, uid, link,
        sum(n_users - 1)::BIGINT AS shared_sum, max(n_users - 1) AS shared_max
    FROM (SELECT DISTINCT * FROM cells) JOIN degrees USING (log_name, split, link, value)
    GROUP BY ALL
)
SELECT *, median(shared_sum) OVER (PARTITION BY log_name, split, link) AS median_sum,
    shared_max / nullif(shared_sum + median_sum, 0) AS shared_ratio
FROM exposure
