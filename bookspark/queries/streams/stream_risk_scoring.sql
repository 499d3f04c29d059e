WITH groups AS (
    SELECT
        customer_type, market_segment, distribution_channel, is_repeated_guest,
        avg(is_canceled) AS group_rate
    FROM bookings
    GROUP BY ALL
), countries AS (
    SELECT country, avg(is_canceled) AS country_rate FROM bookings GROUP BY ALL
), agents AS (
    SELECT agent, avg(is_canceled) AS agent_rate FROM bookings GROUP BY ALL
), lead_times AS (
    SELECT
        lead_time,
        (SELECT avg((sign(asked.lead_time::BIGINT - lead_time) + 1) / 2) FROM bookings)
            AS lead_time_score
    FROM (SELECT DISTINCT lead_time FROM raw_bookings) AS asked
)
SELECT
    row_id,
    lead_time_score,
    CASE WHEN lead_time_score IS NOT NULL AND total_of_special_requests IS NOT NULL THEN least(
        1,
        0.30 * coalesce(group_rate, 0)
            + 0.20 * coalesce(country_rate, 0)
            + 0.15 * coalesce(agent_rate, 0)
            + 0.15 * lead_time_score
            + 0.10 * CASE deposit_type WHEN 'Non Refund' THEN 0.8 WHEN 'Refundable' THEN 0.5
                ELSE 0.3 END::DOUBLE
            + 0.10 * (1 - least(total_of_special_requests, 5) / 5)
    ) END AS cancellation_risk_score
FROM (SELECT * REPLACE (coalesce(agent, 0) AS agent) FROM raw_bookings)
LEFT JOIN groups USING (customer_type, market_segment, distribution_channel, is_repeated_guest)
LEFT JOIN countries USING (country)
LEFT JOIN agents USING (agent)
LEFT JOIN lead_times USING (lead_time)
