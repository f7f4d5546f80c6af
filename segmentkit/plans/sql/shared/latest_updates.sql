SELECT * FROM household_updates
QUALIFY row_number() OVER (PARTITION BY hh_id ORDER BY as_of DESC NULLS LAST, update_id DESC) = 1
