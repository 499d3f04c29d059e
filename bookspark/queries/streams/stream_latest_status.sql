SELECT booking_id, update_id, changed_at, is_canceled, reservation_status, reservation_status_date
FROM booking_updates
WHERE booking_id IS NOT NULL AND changed_at IS NOT NULL AND reservation_status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, update_id DESC) = 1
