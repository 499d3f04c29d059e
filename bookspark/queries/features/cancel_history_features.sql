SELECT
    booking_id,
    count(is_canceled) OVER earlier_customer_group AS customer_group_hist_booking_count,
    coalesce(avg(is_canceled) OVER earlier_customer_group, 0) AS customer_group_hist_cancel_rate,
    count(if(country IS NULL, NULL, is_canceled)) OVER earlier_country
        AS country_hist_booking_count,
    coalesce(avg(if(country IS NULL, NULL, is_canceled)) OVER earlier_country, 0)
        AS country_hist_cancel_rate,
    count(is_canceled) OVER earlier_agent AS agent_hist_booking_count,
    coalesce(avg(is_canceled) OVER earlier_agent, 0) AS agent_hist_cancel_rate,
    count(is_canceled) OVER earlier_hotel AS hotel_hist_booking_count,
    coalesce(avg(is_canceled) OVER earlier_hotel, 0) AS hotel_hist_cancel_rate
FROM ${keyed_bookings}
WINDOW
    earlier_customer_group AS (
        PARTITION BY customer_group_key ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    earlier_country AS (
        PARTITION BY country ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    earlier_agent AS (
        PARTITION BY agent ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    earlier_hotel AS (
        PARTITION BY hotel ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
