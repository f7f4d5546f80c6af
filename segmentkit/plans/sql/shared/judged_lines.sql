SELECT *,
       CASE WHEN line IS NULL OR trim(line, ' ') = '' THEN 'blank'
            WHEN fields[1] = 'hh_id' THEN 'header'
            WHEN len(fields) < 362 THEN 'too_few_fields'
            WHEN len(fields) > 362 THEN 'too_many_fields'
            WHEN regexp_full_match(fields[1], ' *[+-]?\d+ *') AND try_cast(fields[1] AS BIGINT) IS NOT NULL
                THEN 'record'
            ELSE 'bad_id' END AS verdict
FROM (
    SELECT *, list_transform(
        list_zip(regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?)?([^,]*)', 1),
                 regexp_extract_all(',' || line, ',(?:"((?:[^"]|"")*)"?)?([^,]*)', 2)),
        lambda part: nullif(concat(replace(part[1], '""', '"'), part[2]), '')) AS fields
    FROM extract_lines
)
