SELECT hh_id, metro, f3753, row_number() OVER (ORDER BY metro NULLS FIRST, f3753 NULLS FIRST, hh_id) AS row_no
FROM households
