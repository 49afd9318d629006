WITH scaled AS (
    SELECT uid, column_name, CASE WHEN isfinite(value) THEN value END AS x,
        min(x) OVER whole AS low, max(x) OVER whole AS high,
        CASE WHEN high > low THEN (x - low) / (high - low) ELSE x * 0 END AS share
    FROM user_behaviour UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        func_a, func_b, func_c, func_d, func_e, func_f, func_g
    ))
    WINDOW whole AS (PARTITION BY column_name)
), sums AS (
    SELECT column_name, count(share) AS n_values, sum(share) AS scaled_sum,
        var_pop(share) AS scaled_variance
    FROM scaled
    GROUP BY ALL
)
SELECT *, coalesce(
    (scaled_sum - min(scaled_sum) OVER ())
        / nullif(max(scaled_sum) OVER () - min(scaled_sum) OVER (), 0),
    scaled_sum * 0
) AS relative_sum
FROM sums
