SELECT
    booking_id,
    hotel,
    city,
    CASE
        WHEN starts_with(hotel, 'City Hotel') THEN 'City Hotel'
        WHEN starts_with(hotel, 'Resort Hotel') THEN 'Resort Hotel'
        ELSE 'Unknown'
    END AS hotel_type,
    arrival_date,
    year(arrival_date)::INT AS arrival_year,
    month(arrival_date)::INT AS arrival_month_number,
    week(arrival_date)::INT AS arrival_week_number,
    day(arrival_date)::INT AS arrival_day_of_month,
    (isodow(arrival_date) - 1)::INT AS day_of_week,
    (isodow(arrival_date) >= 6)::INT AS is_weekend,
    customer_dim.* EXCLUDE (customer_id),
    booking_facts.* EXCLUDE (booking_id, hotel_id, customer_id, date_id),
    stays_in_weekend_nights + stays_in_week_nights AS total_stays
FROM booking_facts
JOIN hotel_dim USING (hotel_id)
JOIN customer_dim USING (customer_id)
JOIN date_dim USING (date_id)
