SELECT name AS column_name, (cid + 1)::INT AS column_no,
       CASE type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                 WHEN 'VARCHAR' THEN 'string' ELSE 'struct' END AS declared_type,
       CASE WHEN regexp_full_match(name, 'f(14815|163\d\d|151\d\d)') THEN 'score'
            WHEN regexp_full_match(name, 'f(4[89]\d\d|8867)') THEN 'flag' END AS family,
       name NOT IN ('hh_id', 'file_no', 'loc') AS is_attribute
FROM pragma_table_info('households')
