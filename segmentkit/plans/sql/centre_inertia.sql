SELECT centre_id, count(hh_id) AS household_count, coalesce(sum(squared_distance), 0) AS inertia,
       coalesce(sum(sum(squared_distance)) OVER (), 0) AS total_inertia
FROM start_centres
LEFT JOIN (FROM record_segments WHERE origin = 'households') USING (centre_id)
GROUP BY centre_id
