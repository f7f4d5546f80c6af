SELECT *,
       CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
FROM (
    FROM (SELECT hh_id AS household, COLUMNS(*)::VARCHAR FROM households)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (household))))
)
JOIN household_columns USING (column_name)
