SELECT
    column_name,
    if(list_contains(${expected_columns}, column_name), 'expected', 'extra') AS status,
    data_type,
    (SELECT count(*) FROM raw_bookings) AS row_count,
    count(value) AS filled_count
FROM ${export_types} LEFT JOIN ${export_cells} USING (column_name)
GROUP BY column_name, data_type
