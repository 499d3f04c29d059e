SELECT
    is_canceled,
    count(*) AS booking_count,
    count(*) / sum(count(*)) OVER () AS booking_share,
    coalesce(is_canceled IN (0, 1), false) AS is_valid
FROM raw_bookings
GROUP BY is_canceled
