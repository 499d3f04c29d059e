-- Volume, cancellations and price quarter by quarter.
SELECT
    year(arrival_date) AS year,
    quarter(arrival_date) AS quarter,
    sum(bookings) AS booking_count,
    sum(is_canceled_sum) AS cancellation_count,
    round(sum(is_canceled_sum) / sum(is_canceled_count), 4) AS cancellation_rate,
    round(round(sum(adr_sum) / sum(adr_count), 9), 2) AS avg_adr
FROM {totals_by_arrival_date}
GROUP BY ALL
ORDER BY year NULLS FIRST, quarter
