SELECT h.centre_id AS from_centre, coalesce(u.centre_id, h.centre_id) AS to_centre,
       count(*) AS household_count, count(u.centre_id) AS updated_count
FROM (FROM record_segments WHERE origin = 'households') h
FULL JOIN (FROM record_segments WHERE update_id IN (SELECT update_id FROM latest_updates)) u USING (hh_id)
GROUP BY ALL
