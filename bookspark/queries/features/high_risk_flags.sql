WITH rates AS (
    SELECT
        booking_id,
        if(country_hist_booking_count >= 50, country_hist_cancel_rate, NULL) AS country_rate,
        if(agent_hist_booking_count >= 30, agent_hist_cancel_rate, NULL) AS agent_rate
    FROM ${cancel_history_features}
), thresholds AS (
    SELECT
        quantile_cont(country_rate, 0.75) AS country_threshold,
        quantile_cont(agent_rate, 0.75) AS agent_threshold
    FROM rates
)
SELECT
    booking_id,
    country_threshold,
    agent_threshold,
    -- Interpolating between two equal rates can land just above them.
    ((country_rate >= country_threshold - 1e-15) IS TRUE)::INT AS is_high_risk_country,
    ((agent_rate >= agent_threshold - 1e-15) IS TRUE)::INT AS is_high_risk_agent
FROM rates, thresholds
