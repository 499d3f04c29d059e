SELECT
    year(arrival_date)::INT AS year,
    month(arrival_date)::INT AS month,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    round(avg(is_canceled)::DECIMAL(30, 12), 4)::DOUBLE AS cancellation_rate,
    round(avg(adr)::DECIMAL(30, 9), 2)::DOUBLE AS avg_adr,
    round(avg(lead_time)::DECIMAL(30, 12), 2)::DOUBLE AS avg_lead_time
FROM booking_facts JOIN date_dim USING (date_id)
GROUP BY ALL
