-- The raw export with its nights summed and both dates read strictly.
WITH months AS (
    SELECT month::INT AS month, lower(monthname(make_date(2000, month, 1))) AS month_name
    FROM range(1, 13) AS numbers(month)
)
SELECT
    raw_bookings.*,
    stays_in_weekend_nights::BIGINT + stays_in_week_nights AS nights,
    CASE
        WHEN regexp_full_match(reservation_status_date, '\d{4}-\d{2}-\d{2}')
            AND reservation_status_date NOT LIKE '0000%'
        THEN try_cast(reservation_status_date AS DATE)
    END AS status_date,
    CASE
        WHEN arrival_date_year BETWEEN 1000 AND 9999
        THEN try(make_date(arrival_date_year, month, arrival_date_day_of_month))
    END AS arrival_date
FROM raw_bookings LEFT JOIN months ON lower(arrival_date_month) = month_name
