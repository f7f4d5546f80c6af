WITH labelled AS (
    SELECT [f9268, f7504, f10710, f10952] AS features, f3926 AS label, (file_no % 5 + 5) % 5 AS fold
    FROM model_rows WHERE f3926 IS NOT NULL
), predicted AS (
    SELECT fold, label,
           (SELECT avg(label) FROM labelled o WHERE o.fold <> l.fold) AS overall,
           (SELECT avg(label) FROM labelled o
            WHERE o.fold <> l.fold AND o.features IS NOT DISTINCT FROM l.features) AS alike
    FROM labelled l
)
SELECT predictor, fold, count(*) AS row_count, avg(abs(label - prediction)) AS mae
FROM (SELECT fold, label, overall, coalesce(alike, overall) AS cell FROM predicted)
UNPIVOT INCLUDE NULLS (prediction FOR predictor IN (overall, cell))
GROUP BY ALL
