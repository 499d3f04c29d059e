SELECT
    arrival_date,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    avg(is_canceled) AS cancellation_rate,
    avg(adr) AS avg_adr,
    avg(lead_time) AS avg_lead_time,
    avg(stays_in_weekend_nights + stays_in_week_nights) AS avg_total_stays
FROM bookings
GROUP BY ALL
