WITH rules AS (
    SELECT column_name, codes,
           if(isnan(min_value), NULL, min_value) AS low, if(isnan(max_value), NULL, max_value) AS high
    FROM data_dictionary WHERE column_name <> 'loc'
)
SELECT column_name, count(cell) AS checked_count,
       count(cell) FILTER (
           declared_type = 'string' AND codes IS NOT NULL AND list_position(codes, cell) IS NULL
           OR (low IS NOT NULL OR high IS NOT NULL) AND (number IS NULL OR number < low OR number > high)
       ) AS violation_count,
       violation_count / nullif(checked_count, 0) AS violation_share
FROM household_cells JOIN rules USING (column_name)
GROUP BY column_name
