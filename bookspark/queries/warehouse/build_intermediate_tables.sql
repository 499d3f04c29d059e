WITH covered AS (
    SELECT 'cleaned' AS table_name, 1 AS bookings, is_canceled AS cancellations FROM bookings
    UNION ALL
    SELECT 'modeling_base', 1, is_canceled FROM bookings
    UNION ALL
    SELECT 'customer_profile_table', booking_count, cancellation_count
    FROM ${customer_profile_table}
    UNION ALL
    SELECT 'hotel_summary_table', booking_count, cancellation_count FROM ${hotel_summary_table}
    UNION ALL
    SELECT 'time_dimension_table', 0, 0 FROM ${time_dimension_table}
    UNION ALL
    SELECT 'booking_behavior_by_arrival_date', booking_count, cancellation_count
    FROM ${booking_behavior_by_arrival_date}
), tables(table_name, column_count, has_bookings) AS (
    VALUES
        ('cleaned', 36, true),
        ('modeling_base', 34, true),
        ('customer_profile_table', 11, true),
        ('hotel_summary_table', 8, true),
        ('time_dimension_table', 7, false),
        ('booking_behavior_by_arrival_date', 7, true)
)
SELECT
    table_name,
    count(covered.bookings) AS row_count,
    column_count,
    if(has_bookings, coalesce(sum(covered.bookings), 0), NULL)::BIGINT AS booking_count,
    if(has_bookings, coalesce(sum(cancellations), 0), NULL)::BIGINT AS cancellation_count
FROM tables LEFT JOIN covered USING (table_name)
GROUP BY table_name, column_count, has_bookings
