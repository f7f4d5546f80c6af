SELECT *, yes_count / nullif(answered_count, 0) AS yes_share,
       yes_share / nullif(sum(yes_count) OVER flag / nullif(sum(answered_count) OVER flag, 0), 0) AS lift
FROM (
    SELECT centre_id, column_name AS flag_column, count(*) FILTER (cell = 'Y') AS yes_count,
           count(*) FILTER (cell IN ('Y', 'U')) AS answered_count
    FROM household_cells JOIN record_segments ON household = hh_id
    WHERE origin = 'households' AND family = 'flag'
    GROUP BY ALL
)
WINDOW flag AS (PARTITION BY flag_column)
