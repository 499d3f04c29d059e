SELECT
    booking_id, hotel_id, customer_id, date_id, b.hotel, b.city, hotel_type, arrival_date,
    week AS arrival_week_number, day_of_week, is_weekend, is_canceled, adr,
    stays_in_weekend_nights + stays_in_week_nights AS total_stays
FROM bookings AS b
JOIN ${hotel_dimension} AS h ON b.hotel = h.hotel AND b.city IS NOT DISTINCT FROM h.city
JOIN ${customer_dimension}
    USING (customer_type, market_segment, distribution_channel, is_repeated_guest)
JOIN ${date_dimension} USING (arrival_date)
