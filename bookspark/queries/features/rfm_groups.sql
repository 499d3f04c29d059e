WITH figures AS (
    SELECT
        customer_group_key,
        count(*) AS group_booking_count,
        avg(estimated_revenue) AS group_avg_revenue,
        sum(estimated_revenue) AS group_total_revenue,
        max(arrival_date) AS last_arrival_date,
        (max(max(arrival_date)) OVER () - max(arrival_date))::INT AS group_recency_days
    FROM bookings JOIN ${booking_features} USING (booking_id)
    GROUP BY customer_group_key
), scores AS (
    SELECT
        *,
        ceil(
            5 * (2 * rank() OVER (ORDER BY group_recency_days DESC) - 1
                + count(*) OVER (PARTITION BY group_recency_days)) / (2 * count(*) OVER ())
        )::INT AS r_score,
        ceil(
            5 * (2 * rank() OVER (ORDER BY group_booking_count) - 1
                + count(*) OVER (PARTITION BY group_booking_count)) / (2 * count(*) OVER ())
        )::INT AS f_score,
        ceil(
            5 * (2 * rank() OVER (ORDER BY group_avg_revenue) - 1
                + count(*) OVER (PARTITION BY group_avg_revenue)) / (2 * count(*) OVER ())
        )::INT AS m_score,
        r_score + f_score + m_score AS rfm_value_score
    FROM figures
)
SELECT
    *,
    CASE
        WHEN rfm_value_score >= quantile_cont(rfm_value_score, 0.75) OVER () THEN 'high_value'
        WHEN rfm_value_score >= quantile_cont(rfm_value_score, 0.5) OVER () THEN 'potential'
        WHEN rfm_value_score >= quantile_cont(rfm_value_score, 0.25) OVER () THEN 'dormant'
        ELSE 'lost'
    END AS rfm_segment,
    (rfm_segment = 'high_value')::INT AS is_high_value_customer_group
FROM scores
