WITH counts AS (
    SELECT column_name, value, count(*) AS copies
    FROM ${export_cells}
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(copies), 0)::BIGINT AS value_count,
    count(value) AS unique_count,
    first(value ORDER BY copies DESC, value) AS top_value,
    coalesce(max(copies), 0) AS top_count
FROM ${export_types} LEFT JOIN counts USING (column_name)
WHERE data_type = 'string'
GROUP BY column_name
