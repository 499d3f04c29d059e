SELECT
    customer_type,
    is_repeated_guest,
    market_segment,
    distribution_channel,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    avg(is_canceled) AS cancellation_rate,
    avg(lead_time) AS avg_lead_time,
    avg(adr) AS avg_adr,
    avg(stays_in_weekend_nights + stays_in_week_nights) AS avg_total_stays,
    avg(total_of_special_requests) AS avg_special_requests
FROM bookings
GROUP BY ALL
