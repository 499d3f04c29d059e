WITH versions AS (
    SELECT DISTINCT * FROM booking_updates
    WHERE changed_at IS NOT NULL AND booking_id IN (SELECT booking_id FROM bookings)
    UNION ALL BY NAME
    FROM bookings
)
SELECT
    booking_id,
    any_value(
        COLUMNS('^(is_canceled|reservation_status|reservation_status_date|assigned_room_type|adr)$')
        ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ),
    count(update_id) AS update_count,
    max(changed_at) AS last_changed_at
FROM versions
GROUP BY booking_id
