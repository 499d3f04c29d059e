-- The records of loadable files as maps from column to text, with the reason against each if any.
WITH types AS (
    SELECT column_name AS name, column_type AS type, row_number() OVER () AS place
    FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM raw_bookings)
), judged AS (
    SELECT
        *,
        CASE type
            WHEN 'VARCHAR' THEN true
            WHEN 'DOUBLE' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
                AND isfinite(try_cast(text AS DOUBLE))
            WHEN 'INTEGER' THEN regexp_full_match(text, '[+-]?\d+(\.0*)?')
                AND try_cast(text AS INT) IS NOT NULL
            ELSE regexp_full_match(text, '[+-]?\d+(\.0*)?') AND try_cast(text AS BIGINT) IS NOT NULL
        END IS TRUE OR text IS NULL AS is_readable
    FROM ${file_cells} JOIN types USING (name)
    WHERE file_id IN (SELECT file_id FROM ${file_schema_check} WHERE is_valid)
)
SELECT
    file_id,
    record_no,
    line,
    map(list(name), list(text)) AS cell,
    CASE
        WHEN surplus < 0 THEN 'too few fields'
        WHEN surplus > 0 THEN 'too many fields'
        ELSE 'unreadable number: ' || string_agg(name, '|' ORDER BY place) FILTER (NOT is_readable)
    END AS reason
FROM judged
GROUP BY file_id, record_no, line, surplus
