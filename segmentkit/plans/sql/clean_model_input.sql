SELECT * EXCLUDE (file_no) FROM model_rows
