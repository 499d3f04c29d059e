-- The non-empty lines of each delivered file with their unquoted fields; the header is line 0.
WITH files AS (
    SELECT
        file_id,
        list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> ''
        ) AS lines
    FROM booking_files
), lines AS (
    SELECT file_id, (generate_subscripts(lines, 1) - 1)::INT AS record_no, unnest(lines) AS line
    FROM files
)
SELECT
    *,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM lines
