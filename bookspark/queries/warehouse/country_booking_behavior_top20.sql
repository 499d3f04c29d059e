SELECT
    country,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    round(avg(is_canceled)::DECIMAL(30, 12), 4)::DOUBLE AS cancellation_rate,
    round(avg(adr)::DECIMAL(30, 9), 2)::DOUBLE AS avg_adr,
    round(avg(lead_time)::DECIMAL(30, 12), 2)::DOUBLE AS avg_lead_time
FROM ${analysis_view}
WHERE country IS NOT NULL
GROUP BY country
ORDER BY booking_count DESC, country
LIMIT 20
