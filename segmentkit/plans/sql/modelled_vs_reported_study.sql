WITH compared AS (
    SELECT line_id, column_name,
           CASE column_name
               WHEN 'f16383' THEN if(isfinite(number) AND number <> 0, number, 50)
               WHEN 'f1009' THEN if(isfinite(number), number, NULL)
               ELSE CASE cell WHEN 'Y' THEN 1 WHEN 'U' THEN 0 ELSE 0.5 END::DOUBLE
           END AS amount
    FROM extract_cells
    WHERE column_name IN ('f16383', 'f4873', 'f8867', 'f1009')
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.amount + b.amount) AS pair_count,
       nullif(corr(a.amount, b.amount), 'NaN'::DOUBLE) AS r
FROM compared a JOIN compared b USING (line_id)
GROUP BY ALL
