SELECT
    CASE
        WHEN lead_time IS NULL OR lead_time > 180 THEN '181+'
        WHEN lead_time > 90 THEN '91-180'
        WHEN lead_time > 30 THEN '31-90'
        WHEN lead_time > 7 THEN '8-30'
        ELSE '0-7'
    END AS lead_time_group,
    count(*) AS booking_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    round(avg(is_canceled)::DECIMAL(30, 12), 4)::DOUBLE AS cancellation_rate,
    round(avg(adr)::DECIMAL(30, 9), 2)::DOUBLE AS avg_adr
FROM ${analysis_view}
GROUP BY ALL
