SELECT
    booking_id,
    is_canceled,
    CASE
        WHEN row_number() OVER shuffled <= 7 * count(*) OVER class // 10 THEN 'train'
        WHEN row_number() OVER shuffled <= 9 * count(*) OVER class // 10 THEN 'validation'
        ELSE 'test'
    END AS dataset_split
FROM bookings
WINDOW
    class AS (PARTITION BY is_canceled),
    shuffled AS (PARTITION BY is_canceled ORDER BY md5('42:' || booking_id), booking_id)
