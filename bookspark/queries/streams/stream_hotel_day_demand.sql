SELECT
    hotel,
    arrival_date,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    avg(adr) AS avg_adr,
    count(*) / max(count(*)) OVER (PARTITION BY hotel) AS estimated_occupancy_proxy
FROM bookings
GROUP BY hotel, arrival_date
