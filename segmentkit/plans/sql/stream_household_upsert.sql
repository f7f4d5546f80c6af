SELECT hh_id, update_id, as_of, metro, f3753, f14592,
       (SELECT count(DISTINCT update_id) FROM household_updates u WHERE u.hh_id = h.hh_id) AS update_count
FROM current_households h
