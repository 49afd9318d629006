SELECT uid, tag, count(*) OVER (PARTITION BY tag) AS class_size,
    CASE tag WHEN 0 THEN 1 ELSE count(*) FILTER (tag = 0) OVER () / class_size END AS weight
FROM risk_users
WHERE tag IN (0, 1)
