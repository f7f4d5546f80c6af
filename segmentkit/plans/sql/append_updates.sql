SELECT origin, hh_id,
       [*COLUMNS('^f(3753|3464|14592|3931|3927|7035|5558|3473|1009|900[123]|14815|(163|151|21|61|71)\d\d)$')] AS int_values,
       [*COLUMNS('^(metro|f(7504|9268|10710|10952|3471|14593|3926|9013|900[45]|4[89]\d\d|8867))$')] AS text_values,
       [*COLUMNS('^(f720\d|latitude|longitude)$')] AS double_values,
       loc
FROM all_records
