SELECT line_id, file_name, verdict AS reason, if(verdict = 'blank', 0, len(fields))::INT AS field_count
FROM judged_lines
WHERE verdict NOT IN ('record', 'header')
