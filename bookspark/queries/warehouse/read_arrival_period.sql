WITH facts AS ${build_star_schema}, busiest AS (
    SELECT hotel_id FROM facts GROUP BY hotel_id ORDER BY count(*) DESC, hotel_id LIMIT 1
), answers AS (
    SELECT 'one_month' AS request_name, * FROM facts
    WHERE arrival_date BETWEEN '2024-02-01' AND '2024-02-29'
    UNION ALL
    SELECT 'resort_year_end', * FROM facts
    WHERE arrival_date BETWEEN '2023-12-20' AND '2024-01-10' AND hotel_type = 'Resort Hotel'
    UNION ALL
    SELECT 'busiest_hotel_summer', * FROM facts
    WHERE arrival_date BETWEEN '2024-06-15' AND '2024-09-15' AND hotel_id IN (FROM busiest)
)
SELECT
    request_name, booking_id, hotel_id, hotel, city, hotel_type, arrival_date,
    market_segment, is_canceled, lead_time, adr, total_stays
FROM answers JOIN (SELECT booking_id, market_segment, lead_time FROM bookings) USING (booking_id)
