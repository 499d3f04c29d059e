-- Returning guests against new ones.
SELECT
    if(is_repeated_guest = 1, 'repeated_guest', 'new_guest') AS guest_type,
    sum(bookings) AS booking_count,
    sum(is_canceled_sum) AS cancellation_count,
    round(sum(is_canceled_sum) / sum(is_canceled_count), 4) AS cancellation_rate,
    round(round(sum(adr_sum) / sum(adr_count), 9), 2) AS avg_adr,
    round(sum(total_of_special_requests_sum) / sum(total_of_special_requests_count), 2)
        AS avg_special_requests
FROM {totals_by_is_repeated_guest}
GROUP BY is_repeated_guest
ORDER BY is_repeated_guest DESC NULLS LAST
