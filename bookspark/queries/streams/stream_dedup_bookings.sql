SELECT DISTINCT * EXCLUDE (row_id) REPLACE (
    coalesce(children, 0) AS children,
    coalesce(agent, 0) AS agent,
    coalesce(company, 0) AS company
)
FROM raw_bookings
