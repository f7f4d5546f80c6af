SELECT column_name, column_no, declared_type,
       CASE declared_type WHEN 'string' THEN 'text' WHEN 'struct' THEN 'other' ELSE 'numeric' END AS kind,
       (SELECT count(*) FROM households) AS row_count, (count(*) OVER ())::INT AS column_count
FROM household_columns
