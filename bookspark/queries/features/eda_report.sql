WITH dimensions AS (
    SELECT
        is_canceled AS label, adr, 'all' AS overall, is_canceled::VARCHAR AS is_canceled,
        is_repeated_guest::VARCHAR AS is_repeated_guest, distribution_channel, customer_type,
        deposit_type, market_segment, reserved_room_type, arrival_month, lead_time_group,
        special_request_group, holiday_proxy, season_type
    FROM bookings
    JOIN ${time_features} USING (booking_id)
    JOIN ${booking_features} USING (booking_id)
)
SELECT
    dimension,
    value,
    count(*) AS booking_count,
    sum(label)::BIGINT AS cancellation_count,
    avg(label) AS cancellation_rate,
    avg(adr) AS avg_adr
FROM dimensions UNPIVOT INCLUDE NULLS (value FOR dimension IN (COLUMNS(* EXCLUDE (label, adr))))
WHERE CASE dimension
    WHEN 'season_type' THEN value <> 'normal'
    WHEN 'reserved_room_type' THEN value IS NOT NULL
    ELSE true
END
GROUP BY ALL
