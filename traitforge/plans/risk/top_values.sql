WITH cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operation_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        mode_code, device1, device2, wifi, ip1_sub
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        merchant, device1, device2, amt_src2, ip1_sub
    ))
), counts AS (
    SELECT log_name, column_name, value, count(*) AS n_rows
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT log_name, column_name,
    row_number() OVER (PARTITION BY log_name, column_name ORDER BY n_rows DESC, value)
        AS value_rank,
    value AS top_value, n_rows
FROM counts
QUALIFY value_rank <= count(*) OVER (PARTITION BY log_name, column_name) // 5
