SELECT len(list_filter(scores, lambda score: score <> 0)) = 0 AS scores_unknown,
       len(list_filter(media, lambda score: score <> 0)) = 0 AS media_unknown,
       array_to_string(list_transform(flags, lambda flag: if(flag IS NULL, '1', '0')), '') AS flag_pattern,
       count(*) AS household_count, count(*) / (SELECT count(*) FROM households) AS household_share
FROM (
    SELECT [*COLUMNS('^f(14815|163\d\d)$')] AS scores, [*COLUMNS('^f151\d\d$')] AS media,
           [*COLUMNS('^f(4[89]\d\d|8867)$')] AS flags
    FROM households
)
GROUP BY scores_unknown, media_unknown, flag_pattern
