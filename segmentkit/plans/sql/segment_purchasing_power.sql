SELECT measure, centre_id, f3753 AS age,
       count(f3753) AS household_count, avg(spend) AS mean, avg(spend) * count(f3753) AS purchasing_power
FROM (FROM households JOIN record_segments USING (hh_id) WHERE origin = 'households')
UNPIVOT INCLUDE NULLS (spend FOR measure IN (f7035, f3931, f3927))
GROUP BY ALL
