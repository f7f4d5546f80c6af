SELECT file_no, count(*) AS row_count, (sum(count(*)) OVER (ORDER BY file_no))::BIGINT AS running_total
FROM households
GROUP BY file_no
