SELECT column_name, count(*) AS distinct_count, bool_or(cell IS NULL) AS has_null
FROM (
    SELECT DISTINCT column_name,
           CASE WHEN declared_type = 'double' AND cell IN ('-0.0', '-nan') THEN cell[2:] ELSE cell END AS cell
    FROM household_cells WHERE column_name <> 'loc'
)
GROUP BY column_name
