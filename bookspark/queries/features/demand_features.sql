WITH days AS (
    SELECT booking_id, hotel, count(*) OVER (PARTITION BY hotel, arrival_date) AS arrivals
    FROM bookings
)
SELECT
    booking_id,
    arrivals AS hotel_daily_booking_count,
    arrivals / max(arrivals) OVER (PARTITION BY hotel) AS estimated_occupancy_proxy,
    ceil(
        5 * (2 * rank() OVER (ORDER BY arrivals) - 1
            + count(*) OVER (PARTITION BY arrivals)) / (2 * count(*) OVER ())
    )::INT AS demand_pressure_score
FROM days
