SELECT attribute, score, attribute_value, count(*) AS household_count
FROM (
    SELECT coalesce(nullif(f16383, 0), 50) AS score, f1009::DOUBLE AS f1009,
           CASE f4873 WHEN 'Y' THEN 1 WHEN 'U' THEN 0 ELSE 0.5 END::DOUBLE AS f4873,
           CASE f8867 WHEN 'Y' THEN 1 WHEN 'U' THEN 0 ELSE 0.5 END::DOUBLE AS f8867
    FROM households
)
UNPIVOT (attribute_value FOR attribute IN (f4873, f8867, f1009))
GROUP BY ALL
