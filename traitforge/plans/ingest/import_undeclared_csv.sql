WITH lines AS (
    SELECT feed, file_name, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM export_lines
    WHERE feed IN ('operation_log', 'transaction_log', 'risk_users')
), headers AS (
    SELECT feed, file_name, min(line_text) AS header,
        min(fields) FILTER (list_unique(fields || ['']) = len(fields) + 1) AS names
    FROM lines
    WHERE line_no = 1
    GROUP BY ALL
    HAVING count(DISTINCT line_text) = 1
), judged AS (
    SELECT feed, names, fields, coalesce(len(fields) = len(names), false) AS is_kept
    FROM lines LEFT JOIN headers USING (feed, file_name)
    WHERE line_no <> 1 AND line_text <> '' AND line_text IS DISTINCT FROM header
), sizes AS (
    SELECT feed, count(*) FILTER (is_kept) AS n_rows, count(*) FILTER (NOT is_kept) AS n_rejected
    FROM judged
    GROUP BY ALL
), cells AS (
    SELECT *, regexp_full_match(text, '-?[0-9]+') AS is_integer,
        CASE WHEN is_integer THEN TRY_CAST(text AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM (SELECT feed, unnest(names) AS name, unnest(fields) AS text FROM judged WHERE is_kept)
    WHERE text NOT IN ('', 'n/a', 'NaN')
), typed AS (
    SELECT feed, name,
        CASE
            WHEN name IN ('device1', 'geo_code', 'channel') OR count(text) = 0 THEN 'string'
            WHEN count(whole) = count(text) THEN 'bigint'
            WHEN count(number) = count(text) AND NOT bool_and(is_integer) THEN 'double'
            ELSE 'string'
        END AS data_type
    FROM (SELECT DISTINCT feed, unnest(names) AS name FROM headers)
    LEFT JOIN cells USING (feed, name)
    GROUP BY feed, name
)
SELECT feed AS table_name, name AS column_name, data_type,
    coalesce(any_value(n_rows), 0) AS n_rows,
    coalesce(any_value(n_rejected), 0) AS n_rejected,
    count(text) AS n_filled,
    CASE data_type
        WHEN 'bigint' THEN count(DISTINCT whole)
        WHEN 'double' THEN count(DISTINCT number)
        ELSE count(DISTINCT text)
    END AS n_distinct,
    coalesce(sum(CASE data_type WHEN 'string' THEN length(text) ELSE number END), 0) AS total
FROM typed LEFT JOIN cells USING (feed, name) LEFT JOIN sizes USING (feed)
GROUP BY feed, name, data_type
