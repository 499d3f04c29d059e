-- Share of all bookings, cancellations and price for each reserved room type.
SELECT
    reserved_room_type,
    sum(bookings) AS booking_count,
    round(sum(bookings) / sum(sum(bookings)) OVER (), 4) AS booking_share,
    sum(is_canceled_sum) AS cancellation_count,
    round(sum(is_canceled_sum) / sum(is_canceled_count), 4) AS cancellation_rate,
    round(round(sum(adr_sum) / sum(adr_count), 9), 2) AS avg_adr
FROM {totals_by_reserved_room_type}
GROUP BY reserved_room_type
ORDER BY booking_count DESC, reserved_room_type NULLS LAST
