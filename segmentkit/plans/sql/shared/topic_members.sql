SELECT DISTINCT lower(vertical) AS topic, column_name FROM verticals WHERE vertical IS NOT NULL
