WITH cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        app_version, wifi, ip1_sub
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        merchant, bal, ip1_sub
    ))
), sizes(log_name, column_name, k) AS (
    VALUES ('operation', 'app_version', 15), ('operation', 'wifi', 10),
        ('operation', 'ip1_sub', 20), ('transaction', 'merchant', 25),
        ('transaction', 'bal', 10), ('transaction', 'ip1_sub', 15)
), candidates AS (
    SELECT log_name, column_name, value, count(*) FILTER (split = 'test') AS n
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
    HAVING n > 0 AND bool_or(split = 'train')
), kept AS (
    SELECT log_name, column_name, value, n, row_number() OVER (
        PARTITION BY log_name, column_name
        ORDER BY n DESC, CASE WHEN column_name = 'bal' THEN value::BIGINT END, value
    ) AS value_rank
    FROM candidates JOIN sizes USING (log_name, column_name)
    QUALIFY value_rank <= k
)
SELECT log_name, column_name, value_rank::INTEGER AS value_rank, value AS top_value, n AS test_rows
FROM kept
