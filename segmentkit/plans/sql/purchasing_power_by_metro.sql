SELECT *, purchasing_power / nullif(sum(purchasing_power) OVER (PARTITION BY measure, metro), 0) AS metro_share
FROM (
    SELECT measure, metro, f3753 AS age,
           count(f3753) AS household_count, avg(spend) AS mean, avg(spend) * count(f3753) AS purchasing_power
    FROM households UNPIVOT INCLUDE NULLS (spend FOR measure IN (f7035, f3931, f3927))
    GROUP BY ALL
)
