SELECT nullif(column_name, '') AS column_name, nullif(lower(vertical), '') AS vertical,
       nullif(lower(vertical_2), '') AS vertical_2
FROM verticals
