-- The bookings with their customer group key and their place in the order of history.
SELECT
    *,
    concat_ws('|', customer_type, market_segment, distribution_channel, is_repeated_guest)
        AS customer_group_key,
    row_number() OVER (ORDER BY arrival_date, reservation_status_date NULLS LAST, booking_id)
        AS turn
FROM bookings
