WITH train AS ${train_values}, chosen AS (
    SELECT booking_id, feature_name, value
    FROM train
    WHERE feature_name IN (
        SELECT feature_name FROM ${variance_and_correlation}
        WHERE kept_by_variance_threshold
        ORDER BY round(abs_target_correlation, 12) DESC, feature_name
        LIMIT 20
    )
    UNION ALL
    SELECT DISTINCT booking_id, 'is_canceled', is_canceled FROM train
    UNION ALL
    -- This null keeps the label in the matrix even without train rows.
    SELECT 0, 'is_canceled', NULL
)
SELECT
    a.feature_name AS feature_a,
    b.feature_name AS feature_b,
    nullif(corr(a.value, b.value), 'nan') AS correlation
FROM chosen AS a JOIN chosen AS b USING (booking_id)
GROUP BY ALL
