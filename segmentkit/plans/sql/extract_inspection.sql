SELECT column_name, field_no::INT AS column_no, count(*) AS record_count,
       CASE WHEN count(cell) = 0 THEN 'empty' WHEN bool_and(is_whole) THEN 'integer'
            WHEN count(number) = count(cell) THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = 'Y') AS yes_count, count(*) FILTER (cell = 'U') AS unknown_count,
       if(inferred_type = 'string', NULL, min(number)) AS min_value,
       if(inferred_type = 'string', NULL, max(number)) AS max_value
FROM extract_cells
GROUP BY column_name, field_no
