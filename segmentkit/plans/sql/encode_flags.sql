SELECT hh_id,
       list_transform(flags, lambda flag: CASE flag WHEN 'Y' THEN 1 WHEN 'U' THEN 0 ELSE 0.5 END::DOUBLE)
           AS lifestyle_flags,
       len(list_filter(flags, lambda flag: flag NOT IN ('Y', 'U')))::INT AS stray_count
FROM (SELECT hh_id, [*COLUMNS('^f(4[89]\d\d|8867)$')] AS flags FROM households)
