WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bookings) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), measured AS (
    SELECT
        column_name,
        column_type,
        min(try_cast(value AS BIGINT)) FILTER (column_type LIKE '%INT%') AS min_value,
        max(try_cast(value AS BIGINT)) FILTER (column_type LIKE '%INT%') AS max_value,
        count(DISTINCT value) / (SELECT greatest(count(*), 1) FROM bookings) AS ratio
    FROM (DESCRIBE bookings) LEFT JOIN cells USING (column_name)
    GROUP BY column_name, column_type
)
SELECT
    column_name,
    CASE
        WHEN column_type = 'VARCHAR' THEN if(ratio < 0.5, 'category', 'string')
        WHEN column_type NOT LIKE '%INT%' THEN lower(column_type)
        WHEN min_value IS NULL OR (min_value >= -128 AND max_value <= 127) THEN 'tinyint'
        WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
        WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS planned_type,
    min_value,
    max_value,
    if(column_type = 'VARCHAR', ratio, NULL) AS unique_ratio
FROM measured
