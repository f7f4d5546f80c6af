SELECT hh_id, file_no, f14593, f3464, f3473, f9268, f5558, f7504, f10710, f10952, f3926
FROM households
WHERE file_no IN (10, 100, 130, 190, 350, 380)
