WITH counted AS (
    SELECT hh_id, source, code, count(code) OVER (PARTITION BY source, code) AS frequency
    FROM model_rows UNPIVOT INCLUDE NULLS (code FOR source IN (f9268, f7504, f10710, f10952, f14593))
), ranked AS (
    SELECT hh_id, source,
           (dense_rank() OVER (PARTITION BY source ORDER BY frequency DESC, code) - 1)::DOUBLE AS place
    FROM counted
)
SELECT hh_id,
       min(place) FILTER (source = 'f9268') AS f9268_index,
       min(place) FILTER (source = 'f7504') AS f7504_index,
       min(place) FILTER (source = 'f10710') AS f10710_index,
       min(place) FILTER (source = 'f10952') AS f10952_index,
       min(place) FILTER (source = 'f14593') AS f14593_index,
       [f9268_index, f7504_index, f10710_index, f10952_index] AS features
FROM ranked
GROUP BY hh_id
