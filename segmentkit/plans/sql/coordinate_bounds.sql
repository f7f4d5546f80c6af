SELECT if(grouping(metro) = 1, 'all', 'metro') AS scope, metro, count(*) AS household_count,
       min(latitude) FILTER (isfinite(latitude)) AS min_latitude,
       max(latitude) FILTER (isfinite(latitude)) AS max_latitude,
       min(longitude) FILTER (isfinite(longitude)) AS min_longitude,
       max(longitude) FILTER (isfinite(longitude)) AS max_longitude
FROM households
GROUP BY ROLLUP (metro)
