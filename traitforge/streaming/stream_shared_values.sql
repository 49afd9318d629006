SELECT split, link, link_value, count(DISTINCT uid) AS n_users, count(*) AS n_rows
FROM operation_log UNPIVOT (link_value FOR link IN (ip1, mac1, wifi, device1, ip1_sub))
GROUP BY ALL
HAVING n_users >= 2
