WITH notices AS (
    SELECT DISTINCT update_id, booking_id, make_timestamp(epoch_us(changed_at))::DATE AS notice_date
    FROM booking_updates
    WHERE is_canceled = 1 AND changed_at IS NOT NULL
)
SELECT
    hotel,
    notice_date,
    count(*) AS notice_count,
    sum(adr * greatest(stays_in_weekend_nights + stays_in_week_nights, 1)) AS revenue_at_stake
FROM notices JOIN bookings USING (booking_id)
GROUP BY ALL
