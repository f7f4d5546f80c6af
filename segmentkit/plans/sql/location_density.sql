WITH placed AS (
    SELECT 100 * (longitude - min(longitude) OVER ())
               / nullif(max(longitude) OVER () - min(longitude) OVER (), 0) AS x,
           100 * (latitude - min(latitude) OVER ())
               / nullif(max(latitude) OVER () - min(latitude) OVER (), 0) AS y
    FROM households
    WHERE isfinite(latitude) AND isfinite(longitude)
)
SELECT least(floor(coalesce(x, 0)) + 1, 100)::INT AS x_bin, least(floor(coalesce(y, 0)) + 1, 100)::INT AS y_bin,
       count(*) AS household_count
FROM placed
GROUP BY ALL
