SELECT column_name, count(cell) AS value_count, avg(number) AS mean, stddev_samp(number) AS stddev,
       min(number) FILTER (declared_type <> 'string') AS min_number,
       max(number) FILTER (declared_type <> 'string') AS max_number,
       min(cell) FILTER (declared_type = 'string') AS min_text,
       max(cell) FILTER (declared_type = 'string') AS max_text
FROM household_cells
WHERE is_attribute
GROUP BY column_name
