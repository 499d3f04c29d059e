SELECT
    row_number() OVER (ORDER BY min(booking_id)) AS customer_id,
    customer_type, market_segment, distribution_channel, is_repeated_guest
FROM bookings
GROUP BY customer_type, market_segment, distribution_channel, is_repeated_guest
