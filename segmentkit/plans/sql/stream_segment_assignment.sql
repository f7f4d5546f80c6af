SELECT update_id, hh_id, centre_id, squared_distance FROM record_segments WHERE origin = 'updates'
