SELECT first_row_id, last_row_id, copy_count
FROM (
    SELECT
        * EXCLUDE (row_id),
        min(row_id) AS first_row_id,
        max(row_id) AS last_row_id,
        count(*) AS copy_count
    FROM raw_bookings
    GROUP BY ALL
)
WHERE copy_count > 1
