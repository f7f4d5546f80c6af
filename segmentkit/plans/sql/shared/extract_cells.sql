SELECT *,
       regexp_full_match(cell, ' *[+-]?\d+ *') AS is_whole,
       CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(cell AS DOUBLE) END AS number
FROM (
    SELECT line_id, unnest(fields) AS cell, generate_subscripts(fields, 1)::INT AS field_no
    FROM judged_lines WHERE verdict = 'record'
)
JOIN (
    SELECT column_name, declared_type, row_number() OVER (ORDER BY column_no) AS field_no
    FROM household_columns WHERE column_name NOT IN ('file_no', 'loc')
) USING (field_no)
