-- Cancellations by how far ahead guests book. Every booking lands in a band: negative lead
-- times in the first and missing ones in the last.
SELECT
    CASE
        WHEN lead_time <= 7 THEN '0-7'
        WHEN lead_time <= 30 THEN '8-30'
        WHEN lead_time <= 90 THEN '31-90'
        WHEN lead_time <= 180 THEN '91-180'
        ELSE '181+'
    END AS lead_time_group,
    sum(bookings) AS booking_count,
    sum(is_canceled_sum) AS cancellation_count,
    round(sum(is_canceled_sum) / sum(is_canceled_count), 4) AS cancellation_rate,
    round(round(sum(adr_sum) / sum(adr_count), 9), 2) AS avg_adr
FROM {totals_by_lead_time}
GROUP BY lead_time_group
ORDER BY min(lead_time) NULLS LAST
