-- The twenty countries with the most bookings. Codes are not harmonised.
SELECT
    country,
    sum(bookings) AS booking_count,
    sum(is_canceled_sum) AS cancellation_count,
    round(sum(is_canceled_sum) / sum(is_canceled_count), 4) AS cancellation_rate,
    round(round(sum(adr_sum) / sum(adr_count), 9), 2) AS avg_adr,
    round(sum(lead_time_sum) / sum(lead_time_count), 2) AS avg_lead_time
FROM {totals_by_country}
WHERE country IS NOT NULL
GROUP BY country
ORDER BY booking_count DESC, country
LIMIT 20
