SELECT booking_id, is_canceled, lead_time, adr
FROM bookings NATURAL JOIN ${stratified_split}
WHERE dataset_split = 'train'
ORDER BY md5('sample:42:' || booking_id), booking_id
LIMIT 30000
