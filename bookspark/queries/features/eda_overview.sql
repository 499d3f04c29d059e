FROM (
    SELECT
        count(*)::DOUBLE AS booking_count,
        coalesce(sum(is_canceled), 0)::DOUBLE AS cancellation_count,
        round(avg(is_canceled)::DECIMAL(30, 12), 4)::DOUBLE AS cancellation_rate,
        round(avg(adr)::DECIMAL(30, 9), 2)::DOUBLE AS avg_adr,
        round(avg(lead_time)::DECIMAL(30, 12), 2)::DOUBLE AS avg_lead_time,
        round(avg(total_stays)::DECIMAL(30, 12), 2)::DOUBLE AS avg_total_stays
    FROM bookings JOIN ${booking_features} USING (booking_id)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
