SELECT column_name,
       count(number) FILTER (sampled) AS sample_count, avg(number) FILTER (sampled) AS sample_mean,
       count(number) AS full_count, avg(number) AS full_mean, stddev_samp(number) AS full_stddev,
       if(min(number) < max(number), (sample_mean - full_mean) / full_stddev, NULL) AS gap
FROM household_cells
JOIN (SELECT hh_id AS household, file_no IN (10, 100, 130, 190, 350, 380) AS sampled FROM households)
    USING (household)
WHERE is_attribute AND declared_type IN ('int', 'double')
GROUP BY column_name
