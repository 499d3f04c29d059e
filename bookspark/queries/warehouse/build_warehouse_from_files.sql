WITH records AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_id, * FROM ${ingest_booking_files}
), raw_bookings AS (
    SELECT * EXCLUDE (file_id, record_no) FROM records
), inside AS (
    SELECT row_id, measure FROM ${outlier_steps} WHERE is_inside
), rejected AS ${rejected_bookings}, bookings AS (
    SELECT row_number() OVER (ORDER BY row_id) AS booking_id, *
    FROM ${clean_bookings} ANTI JOIN rejected USING (row_id)
)
SELECT
    file_id,
    record_no,
    CASE
        WHEN row_id NOT IN (SELECT row_id FROM inside WHERE measure = 'adr') THEN 'adr_dropped'
        WHEN row_id NOT IN (SELECT row_id FROM inside WHERE measure <> 'adr') THEN 'stays_dropped'
        WHEN row_id IN (SELECT row_id FROM rejected) THEN 'rejected'
        WHEN booking_id IS NULL THEN 'repeat'
        ELSE 'loaded'
    END AS outcome,
    booking_id, hotel_id, customer_id, date_id
FROM records
LEFT JOIN bookings USING (row_id)
LEFT JOIN ${build_star_schema} USING (booking_id)
UNION ALL BY NAME
SELECT file_id, record_no, 'quarantined' AS outcome FROM ${quarantined_file_records}
