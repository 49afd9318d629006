WITH scaled AS (
    SELECT uid, column_name, CASE WHEN isfinite(value) THEN value END AS x,
        min(x) OVER whole AS low, max(x) OVER whole AS high,
        CASE WHEN high > low THEN (x - low) / (high - low) ELSE x * 0 END AS share
    FROM user_behaviour UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        func_a, func_b, func_c, func_d, func_e, func_f, func_g
    ))
    WINDOW whole AS (PARTITION BY column_name)
), shares AS (
    SELECT uid,
        max(share) FILTER (column_name = 'func_a') AS func_a,
        max(share) FILTER (column_name = 'func_b') AS func_b,
        max(share) FILTER (column_name = 'func_c') AS func_c,
        max(share) FILTER (column_name = 'func_d') AS func_d,
        max(share) FILTER (column_name = 'func_e') AS func_e,
        max(share) FILTER (column_name = 'func_f') AS func_f,
        max(share) FILTER (column_name = 'func_g') AS func_g
    FROM scaled
    GROUP BY uid
), handsets AS (
    SELECT uid, gender,
        CASE WHEN isfinite(ram) THEN ram END AS ram,
        CASE WHEN isfinite(ram_left) THEN ram_left END AS ram_left,
        CASE WHEN isfinite(rom) THEN rom END AS rom,
        CASE WHEN isfinite(rom_left) THEN rom_left END AS rom_left,
        CASE WHEN isfinite(font_size) THEN font_size END AS font_size,
        CASE WHEN city IS NOT NULL
            THEN dense_rank() OVER (ORDER BY city NULLS LAST) - 1
        END::INTEGER AS city_code,
        CASE WHEN phone_type IS NOT NULL
            THEN dense_rank() OVER (ORDER BY phone_type NULLS LAST) - 1
        END::INTEGER AS phone_type_code,
        CASE WHEN color IS NOT NULL
            THEN dense_rank() OVER (ORDER BY color NULLS LAST) - 1
        END::INTEGER AS color_code,
        CASE WHEN ct IS NOT NULL
            THEN dense_rank() OVER (ORDER BY ct NULLS LAST) - 1
        END::INTEGER AS ct_code,
        CASE WHEN carrier IS NOT NULL
            THEN dense_rank() OVER (ORDER BY carrier NULLS LAST) - 1
        END::INTEGER AS carrier_code,
        CASE WHEN os IS NOT NULL
            THEN dense_rank() OVER (ORDER BY os NULLS LAST) - 1
        END::INTEGER AS os_code
    FROM user_handsets
)
SELECT uid, age, coalesce(COLUMNS(* EXCLUDE (uid, age)), 0)
FROM age_users
LEFT JOIN handsets USING (uid)
LEFT JOIN (SELECT uid, times FROM user_behaviour) USING (uid)
LEFT JOIN shares USING (uid)
