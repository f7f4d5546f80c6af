SELECT hh_id, file_no, f14593, f3464, f3473, coalesce(f9268, 'U') AS f9268, f5558, f7504, f10710, f10952,
       CASE WHEN regexp_full_match(f3926, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(f3926 AS DOUBLE)) THEN try_cast(f3926 AS DOUBLE) END AS f3926
FROM households
WHERE f5558 IS NOT NULL
