SELECT column_name, cell AS cell_value, count(*) AS row_count
FROM household_cells
WHERE is_attribute AND declared_type IN ('string', 'int')
GROUP BY ALL
