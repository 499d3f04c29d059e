-- Volume, cancellations and price for each hotel name, whatever its city.
SELECT
    hotel,
    sum(bookings) AS booking_count,
    sum(is_canceled_sum) AS cancellation_count,
    round(sum(is_canceled_sum) / sum(is_canceled_count), 4) AS cancellation_rate,
    round(round(sum(adr_sum) / sum(adr_count), 9), 2) AS avg_adr
FROM {totals_by_hotel}
GROUP BY hotel
ORDER BY booking_count DESC, hotel NULLS LAST
