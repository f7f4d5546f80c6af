SELECT line_id, (min(cell) FILTER (column_name = 'hh_id'))::BIGINT AS hh_id,
       list(if(is_whole, try_cast(cell AS INT), NULL) ORDER BY field_no) FILTER (declared_type = 'int')
           AS int_values,
       list(cell ORDER BY field_no) FILTER (declared_type = 'string') AS text_values,
       list(number ORDER BY field_no) FILTER (declared_type = 'double') AS double_values
FROM extract_cells
GROUP BY line_id
