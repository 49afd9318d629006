WITH operations AS (
    SELECT *, split_part(device2, ' ', 1) AS brand FROM operation_log
), transactions AS (
    SELECT *, split_part(device2, ' ', 1) AS brand FROM transaction_log
), cells AS (
    SELECT 'operation' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM operations)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        device1, device2, brand, mode_code
    ))
    UNION ALL
    SELECT 'transaction' AS log_name, split, uid::BIGINT AS uid, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        device1, device2, brand, trans_amt, merchant, amt_src2
    ))
), sizes(column_name, k) AS (
    VALUES ('device1', 20), ('device2', 35), ('brand', 25), ('mode_code', 30), ('trans_amt', 25),
        ('merchant', 10), ('amt_src2', 25)
), candidates AS (
    SELECT log_name, column_name, value, count(*) AS n
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
), kept AS (
    SELECT log_name, column_name, value, row_number() OVER (
        PARTITION BY log_name, column_name
        ORDER BY n DESC, CASE WHEN column_name = 'trans_amt' THEN value::BIGINT END, value
    ) AS value_rank
    FROM candidates JOIN sizes USING (column_name)
    QUALIFY value_rank <= k
), users AS (
    SELECT DISTINCT log_name, column_name, uid,
        CASE WHEN value_rank IS NULL THEN 'THE_OTHER' ELSE value END AS bucket
    FROM cells LEFT JOIN kept USING (log_name, column_name, value)
)
SELECT log_name, column_name, bucket, count(*) AS n_users, avg(tag) AS tag_rate
FROM users JOIN risk_users USING (uid)
WHERE tag IN (0, 1)
GROUP BY ALL
