SELECT * REPLACE (max(file_no) OVER (PARTITION BY hh_id) AS file_no) FROM all_records
QUALIFY row_number() OVER (PARTITION BY hh_id ORDER BY as_of DESC NULLS LAST, update_id DESC NULLS LAST) = 1
