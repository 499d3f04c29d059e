SELECT
    row_number() OVER (ORDER BY min(booking_id)) AS hotel_id,
    hotel,
    city,
    CASE
        WHEN starts_with(hotel, 'City Hotel') THEN 'City Hotel'
        WHEN starts_with(hotel, 'Resort Hotel') THEN 'Resort Hotel'
        ELSE 'Unknown'
    END AS hotel_type
FROM bookings
GROUP BY hotel, city
