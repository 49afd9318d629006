WITH valid AS (
    SELECT line_id, string_split(line_text, chr(9)) AS fields
    FROM inbox_lines
    WHERE feed = 'packages' AND len(fields) = 2 AND fields[1] <> ''
)
SELECT fields[1] AS device_id, line_id, string_split(nullif(fields[2], ''), ',') AS apps,
    len(apps)::INTEGER AS n_apps, count(*) OVER (PARTITION BY fields[1]) AS n_deliveries
FROM valid
QUALIFY line_id = max(line_id) OVER (PARTITION BY fields[1])
