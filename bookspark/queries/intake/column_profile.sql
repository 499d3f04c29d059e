SELECT
    column_name,
    data_type,
    (SELECT count(*) FROM raw_bookings) - count(value) AS missing_count,
    count(*) FILTER (value IS NULL) / (SELECT nullif(count(*), 0) FROM raw_bookings)
        AS missing_ratio,
    count(DISTINCT value) AS unique_count
FROM ${export_types} LEFT JOIN ${export_cells} USING (column_name)
GROUP BY column_name, data_type
