SELECT split, column_name,
    quantile_cont(value::DOUBLE, 0.01) AS p01,
    quantile_cont(value::DOUBLE, 0.25) AS p25,
    quantile_cont(value::DOUBLE, 0.50) AS p50,
    quantile_cont(value::DOUBLE, 0.75) AS p75,
    quantile_cont(value::DOUBLE, 0.99) AS p99
FROM transaction_log UNPIVOT INCLUDE NULLS (value FOR column_name IN (trans_amt, bal))
GROUP BY ALL
