SELECT
    if(is_repeated_guest = 1, 'repeated_guest', 'new_guest') AS guest_type,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    round(avg(is_canceled)::DECIMAL(30, 12), 4)::DOUBLE AS cancellation_rate,
    round(avg(adr)::DECIMAL(30, 9), 2)::DOUBLE AS avg_adr,
    round(avg(total_of_special_requests)::DECIMAL(30, 12), 2)::DOUBLE AS avg_special_requests
FROM ${analysis_view}
GROUP BY is_repeated_guest
