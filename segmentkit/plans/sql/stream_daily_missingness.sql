SELECT make_timestamp(epoch_us(as_of))::DATE AS as_of_date, count(*) AS update_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(as_of) > 86400e6) AS late_count,
       count(*) FILTER (f5558 IS NULL) AS no_size_count,
       count(*) FILTER (len(list_filter(scores, lambda score: score <> 0)) = 0) AS unknown_score_count,
       sum(len(flags) - list_count(flags))::BIGINT AS null_flag_cells
FROM (
    SELECT DISTINCT update_id, as_of, received_at, f5558,
           [*COLUMNS('^f(14815|163\d\d)$')] AS scores, [*COLUMNS('^f(4[89]\d\d|8867)$')] AS flags
    FROM household_updates
)
GROUP BY as_of_date
