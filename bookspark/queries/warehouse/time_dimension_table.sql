SELECT DISTINCT
    arrival_date,
    year(arrival_date)::INT AS year,
    month(arrival_date)::INT AS month,
    week(arrival_date)::INT AS week,
    day(arrival_date)::INT AS day,
    (isodow(arrival_date) - 1)::INT AS day_of_week,
    isodow(arrival_date) >= 6 AS is_weekend
FROM bookings
