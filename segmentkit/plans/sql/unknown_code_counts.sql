SELECT coalesce(column_name, 'all') AS column_name, code, count(*) FILTER (cell = code) AS match_count,
       match_count / count(*) AS match_share
FROM (
    SELECT column_name, cell, unnest(if(family = 'score', ['0'], ['Y', 'U'])) AS code
    FROM household_cells WHERE family IS NOT NULL
) coded
GROUP BY GROUPING SETS ((coded.column_name, code), (code))
