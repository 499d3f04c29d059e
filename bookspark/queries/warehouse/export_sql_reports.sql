WITH reports(report_name, counts) AS (
    SELECT 'booking_overview', list([booking_count, cancellation_count])
    FROM ${booking_overview}
    UNION ALL
    SELECT 'cancel_rate_by_hotel', list([booking_count, cancellation_count])
    FROM ${cancel_rate_by_hotel}
    UNION ALL
    SELECT 'cancellation_rate_time_trend', list([booking_count, cancellation_count])
    FROM ${cancellation_rate_time_trend}
    UNION ALL
    SELECT 'country_booking_behavior_top20', list([booking_count, cancellation_count])
    FROM ${country_booking_behavior_top20}
    UNION ALL
    SELECT 'deposit_type_cancel_rate', list([booking_count, cancellation_count])
    FROM ${deposit_type_cancel_rate}
    UNION ALL
    SELECT 'distribution_channel_share', list([booking_count, cancellation_count])
    FROM ${distribution_channel_share}
    UNION ALL
    SELECT 'lead_time_cancel_rate', list([booking_count, cancellation_count])
    FROM ${lead_time_cancel_rate}
    UNION ALL
    SELECT 'market_segment_share', list([booking_count, cancellation_count])
    FROM ${market_segment_share}
    UNION ALL
    SELECT 'meal_distribution', list([booking_count, cancellation_count])
    FROM ${meal_distribution}
    UNION ALL
    SELECT 'monthly_booking_trend', list([booking_count, cancellation_count])
    FROM ${monthly_booking_trend}
    UNION ALL
    SELECT 'quarterly_booking_trend', list([booking_count, cancellation_count])
    FROM ${quarterly_booking_trend}
    UNION ALL
    SELECT 'repeated_guest_behavior', list([booking_count, cancellation_count])
    FROM ${repeated_guest_behavior}
    UNION ALL
    SELECT 'room_type_distribution', list([booking_count, cancellation_count])
    FROM ${room_type_distribution}
)
SELECT
    report_name,
    coalesce(len(counts), 0) AS row_count,
    coalesce(list_sum([pair[1] FOR pair IN counts]), 0)::BIGINT AS booking_count,
    coalesce(list_sum([pair[2] FOR pair IN counts]), 0)::BIGINT AS cancellation_count
FROM reports
