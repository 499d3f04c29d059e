WITH seasons AS (
    SELECT
        month(arrival_date)::INT AS arrival_month_num,
        CASE
            WHEN count(*) >= quantile_cont(count(*), 0.75) OVER () THEN 'peak'
            WHEN count(*) <= quantile_cont(count(*), 0.25) OVER () THEN 'low'
            ELSE 'normal'
        END AS season_type
    FROM bookings
    GROUP BY arrival_month_num
)
SELECT
    booking_id,
    CASE
        WHEN starts_with(hotel, 'City Hotel') THEN 'City Hotel'
        WHEN starts_with(hotel, 'Resort Hotel') THEN 'Resort Hotel'
        ELSE 'Unknown'
    END AS hotel_type,
    arrival_month_num,
    strftime(arrival_date, '%Y-%m') AS arrival_month,
    quarter(arrival_date)::INT AS arrival_quarter,
    year(arrival_date) || 'Q' || quarter(arrival_date) AS arrival_quarter_label,
    (isodow(arrival_date) - 1)::INT AS arrival_day_of_week,
    (isodow(arrival_date) >= 6)::INT AS is_weekend,
    is_weekend AS is_holiday_proxy,
    if(is_weekend = 1, 'weekend', 'weekday') AS holiday_proxy,
    (isodow(arrival_date) IN (1, 5))::INT AS is_near_holiday_proxy,
    season_type,
    (season_type = 'peak')::INT AS is_peak_season,
    (season_type = 'low')::INT AS is_low_season
FROM bookings JOIN seasons ON month(arrival_date) = arrival_month_num
