SELECT
    hotel,
    month(arrival_date)::INT AS arrival_month_num,
    count(*) AS booking_count,
    avg(adr) AS hotel_month_avg_adr,
    stddev_samp(adr) AS hotel_month_std_adr,
    coalesce(stddev_samp(adr) / nullif(avg(adr), 0), 0) AS price_volatility_index
FROM bookings
GROUP BY ALL
