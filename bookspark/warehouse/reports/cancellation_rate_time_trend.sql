-- Cancellations by year and month. It needs no dimension but the date.
SELECT
    year(arrival_date) AS year,
    month(arrival_date) AS month,
    count(*) AS booking_count,
    sum(is_canceled) AS cancellation_count,
    round(avg(is_canceled), 4) AS cancellation_rate,
    round(round(avg(adr), 9), 2) AS avg_adr,
    round(avg(lead_time), 2) AS avg_lead_time
FROM warehouse_booking_facts
JOIN warehouse_date_dim USING (date_id)
GROUP BY ALL
ORDER BY year NULLS FIRST, month
