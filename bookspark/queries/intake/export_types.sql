-- The export columns with their types, spelled as in Spark.
SELECT
    column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type)
    END AS data_type
FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM raw_bookings)
