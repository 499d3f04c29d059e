SELECT DISTINCT
    update_id,
    booking_id,
    CASE
        WHEN booking_id IS NULL THEN 'missing booking_id'
        WHEN changed_at IS NULL THEN 'missing changed_at'
        ELSE 'unknown booking_id'
    END AS reason
FROM booking_updates
WHERE booking_id IS NULL
    OR changed_at IS NULL
    OR booking_id NOT IN (SELECT booking_id FROM bookings)
