SELECT (row_number() OVER (ORDER BY file_no, hh_id))::INT AS row_no, hh_id, file_no,
       [*COLUMNS('^f(14815|163\d\d)$')] AS lifestyle_scores
FROM households
QUALIFY row_no <= 15
