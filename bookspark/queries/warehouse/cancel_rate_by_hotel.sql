SELECT
    hotel,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    round(avg(is_canceled)::DECIMAL(30, 12), 4)::DOUBLE AS cancellation_rate,
    round(avg(adr)::DECIMAL(30, 9), 2)::DOUBLE AS avg_adr
FROM ${analysis_view}
GROUP BY hotel
