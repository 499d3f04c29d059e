WITH ratios AS (
    SELECT booking_id, if(abs(ratio - 1) <= 1e-10, 1, ratio) AS ratio
    FROM (SELECT *, price_to_customer_group_hist_avg AS ratio FROM ${price_history_features})
)
SELECT
    booking_id,
    ratio AS price_to_customer_group_hist_avg,
    ceil(
        5 * (2 * rank() OVER (ORDER BY ratio) - 1
            + count(*) OVER (PARTITION BY ratio)) / (2 * count(*) OVER ())
    )::INT AS price_sensitivity_score
FROM ratios
