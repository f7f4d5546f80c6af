SELECT topic, min(width)::INT AS column_count, sum(gaps)::BIGINT AS missing_cells, sum(gaps) > 0 AS any_missing,
       count(*) FILTER (gaps = 0) AS complete_rows
FROM (
    SELECT topic, household, count(*) AS width,
           count(*) FILTER (cell IS NULL OR declared_type = 'double' AND cell LIKE '%nan') AS gaps
    FROM household_cells JOIN topic_members USING (column_name)
    GROUP BY ALL
)
GROUP BY topic
