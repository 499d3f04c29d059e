WITH candidates AS (
    SELECT file_id, name
    FROM (SELECT file_id, unnest(fields) AS name FROM ${file_lines} WHERE record_no = 0)
    WHERE lower(name) = 'id' OR ends_with(lower(name), '_id')
), counts AS (
    SELECT
        file_id,
        name AS column_name,
        count(record_no) AS record_count,
        count(DISTINCT coalesce(text, '')) FILTER (record_no IS NOT NULL) AS distinct_count
    FROM candidates LEFT JOIN (FROM ${file_cells} WHERE surplus = 0) USING (file_id, name)
    GROUP BY ALL
)
SELECT
    *,
    record_count = distinct_count AS is_unique,
    bool_or(record_count = distinct_count) OVER (PARTITION BY file_id) AS has_clear_unique_id
FROM counts
