WITH lines AS (
    SELECT line_id, file_name, string_split(line_text, ',') AS fields, CASE
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN fields[1] = '' OR list_bool_or([
            NOT regexp_full_match(field, '-?[0-9]+') OR try_cast(field AS BIGINT) IS NULL
            FOR field IN [fields[1], fields[3], fields[4]] IF field <> ''
        ]) THEN 'bad_value'
        WHEN fields[5] <> '' AND (
            NOT regexp_full_match(fields[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_cast(fields[5] AS DATE) IS NULL OR fields[5] LIKE '0000%'
        ) THEN 'bad_date'
        ELSE 'ok'
    END AS status
    FROM inbox_lines
    WHERE feed = 'usage' AND line_text <> ''
), loaded AS (
    SELECT line_id, try_cast(fields[1] AS BIGINT) AS uid, nullif(fields[2], '') AS appid,
        try_cast(fields[3] AS BIGINT) AS duration, try_cast(fields[4] AS BIGINT) AS times,
        try_cast(fields[5] AS DATE) AS use_date,
        try_cast(regexp_extract(file_name, '^usage_([0-9]{1,2})_', 1) AS INTEGER) AS shard
    FROM lines
    WHERE status = 'ok'
)
SELECT * FROM (SELECT line_id, status FROM lines) LEFT JOIN loaded USING (line_id)
