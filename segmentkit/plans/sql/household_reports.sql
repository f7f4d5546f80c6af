WITH measured AS (
    SELECT 'f3464' AS measure, 'f7504' AS group_column, f7504 AS group_value, f3464 AS amount FROM households
    UNION ALL
    SELECT measure, 'f3753', f3753::VARCHAR, amount
    FROM households UNPIVOT INCLUDE NULLS (amount FOR measure IN (f14592, f3931, f3927, f7035))
), stats AS (
    SELECT measure, group_column, group_value, count(group_value) AS household_count, avg(amount) AS mean,
           stddev_samp(amount) AS stddev, min(amount) AS min_value, max(amount) AS max_value
    FROM measured GROUP BY ALL
)
SELECT 'stats' AS kind, *, NULL::DOUBLE AS purchasing_power FROM stats
UNION ALL
SELECT 'power', *, mean * household_count FROM stats WHERE measure IN ('f7035', 'f3931', 'f3927')
UNION ALL
SELECT 'frequency', 'none', 'f3753', f3753::VARCHAR, count(f3753), NULL, NULL, NULL, NULL, NULL
FROM households GROUP BY f3753
