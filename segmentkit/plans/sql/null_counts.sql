SELECT column_name, count(*) - count(cell) AS null_count, null_count / count(*) AS null_share
FROM household_cells
GROUP BY column_name
