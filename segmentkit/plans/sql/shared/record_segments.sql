WITH centres AS (
    SELECT centre_id, list_transform([*COLUMNS('^f(14815|163\d\d)$')], lambda s: coalesce(nullif(s, 0), 50)::DOUBLE) AS centre
    FROM start_centres
), points AS (
    SELECT DISTINCT origin, hh_id, update_id,
           list_transform([*COLUMNS('^f(14815|163\d\d)$')], lambda s: coalesce(nullif(s, 0), 50)::DOUBLE) AS point
    FROM all_records
)
SELECT origin, hh_id, update_id, unnest(list_min(list_transform(candidates, lambda c: {
           'squared_distance': list_sum(list_transform(point, lambda x, i: (x - c.centre[i]) ** 2)),
           'centre_id': c.centre_id
       })))
FROM (SELECT *, (SELECT list(centres) FROM centres) AS candidates FROM points)
