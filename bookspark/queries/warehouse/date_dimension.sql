SELECT
    row_number() OVER (ORDER BY arrival_date) AS date_id,
    * REPLACE (is_weekend::INT AS is_weekend)
FROM ${time_dimension_table}
