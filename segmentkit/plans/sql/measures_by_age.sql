SELECT column_name AS measure, age, count(age) AS household_count, count(number) AS value_count,
       avg(number) AS mean, stddev_samp(number) AS stddev,
       min(number)::INT AS min_value, max(number)::INT AS max_value
FROM household_cells JOIN (SELECT hh_id AS household, f3753 AS age FROM households) USING (household)
WHERE is_attribute AND declared_type = 'int' AND column_name <> 'f3753'
GROUP BY ALL
