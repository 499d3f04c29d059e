WITH files AS (
    SELECT
        file_id,
        coalesce(any_value(fields) FILTER (record_no = 0), []) AS header,
        count(*) FILTER (record_no > 0) AS record_count,
        ${expected_columns} AS expected
    FROM booking_files LEFT JOIN ${file_lines} USING (file_id)
    GROUP BY file_id
)
SELECT
    file_id,
    len(header)::INT AS column_count,
    record_count,
    array_to_string([name FOR name IN expected IF name NOT IN header], '|') AS missing_columns,
    array_to_string([name FOR name IN header IF name NOT IN expected], '|') AS extra_columns,
    record_count = 0 AS is_empty,
    list_has_all(header, expected) AS is_valid
FROM files
