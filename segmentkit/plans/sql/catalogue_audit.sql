SELECT column_name, count(v.column_name) AS entry_count, count(DISTINCT lower(vertical)) AS topic_count,
       CASE WHEN column_no IS NULL THEN 'absent' WHEN topic_count = 0 THEN 'unlisted'
            WHEN topic_count > 1 THEN 'conflict' ELSE 'ok' END AS status
FROM (FROM verticals WHERE column_name IS NOT NULL) v
FULL JOIN household_columns USING (column_name)
GROUP BY column_name, column_no
