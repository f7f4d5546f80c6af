SELECT hh_id, h.hh_id IS NOT NULL AS has_modelled, u.hh_id IS NOT NULL AS has_reported,
       if(h.f16383 = 0, 50, h.f16383) AS f16383, if(h.f14815 = 0, 50, h.f14815) AS f14815,
       u.f4873, u.f8867, u.f1009, u.f9013
FROM households h
FULL JOIN (
    SELECT hh_id, f1009, f9013,
           CASE f4873 WHEN 'Y' THEN 1 WHEN 'U' THEN 0 ELSE 0.5 END::DOUBLE AS f4873,
           CASE f8867 WHEN 'Y' THEN 1 WHEN 'U' THEN 0 ELSE 0.5 END::DOUBLE AS f8867
    FROM latest_updates
) u USING (hh_id)
