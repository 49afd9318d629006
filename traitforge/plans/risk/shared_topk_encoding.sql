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
), buckets AS (
    SELECT log_name, uid, column_name, value_rank, count(*) AS n_rows
    FROM cells LEFT JOIN kept USING (log_name, column_name, value)
    GROUP BY ALL
), summaries AS (
    SELECT log_name, uid, column_name,
        coalesce(sum(n_rows) FILTER (value_rank IS NULL), 0)::BIGINT AS other_count,
        other_count / sum(n_rows) AS other_share, 1 - other_share AS kept_share,
        avg(n_rows) AS mean_count, max(n_rows) AS max_count, min(n_rows) AS min_count,
        max_count - min_count AS count_range
    FROM buckets
    GROUP BY log_name, uid, column_name
), arrays AS (
    SELECT log_name, uid, column_name, list(coalesce(n_rows, 0) ORDER BY value_rank) AS counts
    FROM summaries
    JOIN kept USING (log_name, column_name)
    LEFT JOIN buckets USING (log_name, uid, column_name, value_rank)
    GROUP BY ALL
)
SELECT log_name, uid, column_name, coalesce(counts, []) AS kept_counts,
    other_count, other_share, kept_share, mean_count, max_count, min_count, count_range
FROM summaries LEFT JOIN arrays USING (log_name, uid, column_name)
