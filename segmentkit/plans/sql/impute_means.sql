SELECT household AS hh_id, list(filled ORDER BY column_no) AS measures
FROM (
    SELECT household, column_no, coalesce(number, avg(number) OVER (PARTITION BY column_no)) AS filled
    FROM household_cells
    WHERE is_attribute AND declared_type IN ('int', 'double') OR column_name = 'f3926'
)
GROUP BY household
