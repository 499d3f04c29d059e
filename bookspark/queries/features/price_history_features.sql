SELECT
    booking_id,
    coalesce(avg(adr) OVER earlier_hotel, avg(adr) OVER ()) AS hotel_hist_avg_adr,
    coalesce(avg(if(city IS NULL, NULL, adr)) OVER earlier_city, avg(adr) OVER ())
        AS city_hist_avg_adr,
    coalesce(avg(adr) OVER earlier_customer_group, avg(adr) OVER ()) AS customer_group_hist_avg_adr,
    coalesce(adr / nullif(hotel_hist_avg_adr, 0), 1) AS price_to_hotel_hist_avg,
    coalesce(adr / nullif(city_hist_avg_adr, 0), 1) AS price_to_city_hist_avg,
    coalesce(adr / nullif(customer_group_hist_avg_adr, 0), 1) AS price_to_customer_group_hist_avg
FROM ${keyed_bookings}
WINDOW
    earlier_hotel AS (
        PARTITION BY hotel ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    earlier_city AS (
        PARTITION BY city ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    earlier_customer_group AS (
        PARTITION BY customer_group_key ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
