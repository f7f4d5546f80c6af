WITH filled AS (
    SELECT household, column_no, favg(number) OVER whole AS mean, coalesce(number, mean) AS amount,
           min(number) OVER whole < max(number) OVER whole AS varies
    FROM household_cells
    WHERE is_attribute
    WINDOW whole AS (PARTITION BY column_no)
), scaled AS (
    SELECT household, column_no,
           if(varies, amount / stddev_samp(amount) OVER (PARTITION BY column_no), 0) AS feature
    FROM filled WHERE mean <> 0
)
SELECT household AS hh_id, list(feature ORDER BY column_no) AS features FROM scaled GROUP BY household
