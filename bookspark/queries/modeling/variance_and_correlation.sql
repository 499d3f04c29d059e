SELECT
    feature_name,
    count(value) AS value_count,
    coalesce(var_pop(value), 0) AS variance,
    count(DISTINCT value) > 1 AS kept_by_variance_threshold,
    coalesce(nullif(corr(value, is_canceled), 'nan'), 0) AS target_correlation,
    abs(target_correlation) AS abs_target_correlation
FROM (SELECT source AS feature_name FROM ${plain_inputs} WHERE treatment = 'scaled')
FULL JOIN ${train_values} USING (feature_name)
GROUP BY feature_name
