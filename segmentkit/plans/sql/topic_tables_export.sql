SELECT topic, if(declared_type = 'string', 'text', 'numeric') AS kind,
       string_agg(column_name, ',' ORDER BY column_no) AS column_names, count(*)::INT AS column_count,
       min(cell_count) AS row_count, sum(filled)::BIGINT AS filled_cells
FROM (
    SELECT column_name, column_no, declared_type, count(*) AS cell_count, count(cell) AS filled
    FROM household_cells WHERE column_name NOT IN ('hh_id', 'loc') GROUP BY ALL
)
JOIN topic_members USING (column_name)
GROUP BY topic, kind
