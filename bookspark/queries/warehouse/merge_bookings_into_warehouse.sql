WITH members AS (
    SELECT 'hotel' AS dimension, hotel_id AS id, [hotel, city] AS key FROM hotel_dim
    UNION ALL
    SELECT
        'customer',
        customer_id,
        [customer_type, market_segment, distribution_channel, is_repeated_guest::VARCHAR]
    FROM customer_dim
    UNION ALL
    SELECT 'date', date_id, [arrival_date::VARCHAR] FROM date_dim
), wanted AS (
    SELECT 'hotel' AS dimension, booking_id, booking_id AS turn, [hotel, city] AS key FROM bookings
    UNION ALL
    SELECT
        'customer',
        booking_id,
        booking_id,
        [customer_type, market_segment, distribution_channel, is_repeated_guest::VARCHAR]
    FROM bookings
    UNION ALL
    SELECT 'date', booking_id, arrival_date - DATE '1970-01-01', [arrival_date::VARCHAR]
    FROM bookings
), ids AS (
    SELECT dimension, key, min(id) AS id FROM members GROUP BY ALL
    UNION ALL
    SELECT
        dimension,
        key,
        (SELECT coalesce(max(id), 0) FROM members WHERE members.dimension = wanted.dimension)
            + row_number() OVER (PARTITION BY dimension ORDER BY min(turn))
    FROM wanted ANTI JOIN members USING (dimension, key)
    GROUP BY dimension, key
), resolved AS (
    SELECT
        booking_id,
        min(id) FILTER (dimension = 'hotel') AS hotel_id,
        min(id) FILTER (dimension = 'customer') AS customer_id,
        min(id) FILTER (dimension = 'date') AS date_id
    FROM wanted JOIN ids USING (dimension, key)
    GROUP BY booking_id
)
SELECT
    booking_id, hotel_id, customer_id, date_id, is_canceled, adr,
    if(booking_id IN (SELECT booking_id FROM booking_facts), 'replaced', 'inserted') AS action
FROM bookings JOIN resolved USING (booking_id)
UNION ALL
SELECT booking_id, hotel_id, customer_id, date_id, is_canceled, adr, 'kept'
FROM booking_facts ANTI JOIN bookings USING (booking_id)
