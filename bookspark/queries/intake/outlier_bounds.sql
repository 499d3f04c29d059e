SELECT
    measure,
    q1,
    q3,
    iqr,
    lower_bound,
    upper_bound,
    count(row_id) AS row_count,
    count(row_id) - count(value) AS missing_count,
    count(*) FILTER (value < 0) AS negative_count,
    count(*) FILTER (value < lower_bound - 1e-9) AS below_count,
    count(*) FILTER (value > upper_bound + 1e-9) AS above_count,
    count(*) FILTER (NOT is_inside) AS outlier_count
FROM (VALUES ('adr'), ('total_stays')) AS steps(measure) LEFT JOIN ${outlier_steps} USING (measure)
GROUP BY ALL
