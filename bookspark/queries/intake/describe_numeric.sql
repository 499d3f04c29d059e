WITH numbers AS (
    SELECT column_name, try_cast(value AS DOUBLE) AS value
    FROM ${export_types} LEFT JOIN ${export_cells} USING (column_name)
    WHERE data_type <> 'string'
)
SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM numbers
GROUP BY column_name
