WITH lists AS (
    SELECT uid, list_filter(string_split(coalesce(apps, ''), '#'), lambda app: app <> '') AS tokens
    FROM user_apps
), occurrences AS (
    SELECT uid, unnest(tokens) AS token, len(tokens) - generate_subscripts(tokens, 1) AS from_end
    FROM lists
), numbered AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS token_id,
        count(*) AS n_times, count(DISTINCT uid) AS n_lists
    FROM occurrences
    GROUP BY token
)
SELECT * FROM numbered
