WITH both_sets AS (
    SELECT *, false AS is_added FROM bookings
    UNION ALL BY NAME
    SELECT *, true AS is_added
    FROM ${clean_bookings}
    WHERE arrival_date IS NOT NULL AND is_canceled IN (0, 1)
)
SELECT
    arrival_date,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    avg(is_canceled) AS cancellation_rate,
    avg(adr) AS avg_adr,
    avg(lead_time) AS avg_lead_time,
    avg(stays_in_weekend_nights + stays_in_week_nights) AS avg_total_stays,
    count(*) FILTER (is_added) AS added_count
FROM both_sets
GROUP BY ALL
