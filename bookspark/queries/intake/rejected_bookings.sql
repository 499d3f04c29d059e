SELECT
    row_id,
    concat_ws(
        '; ',
        if(hotel IS NULL, 'missing hotel', NULL),
        if(arrival_date IS NULL, 'missing arrival_date', NULL),
        if(customer_type IS NULL, 'missing customer_type', NULL),
        if(market_segment IS NULL, 'missing market_segment', NULL),
        if(distribution_channel IS NULL, 'missing distribution_channel', NULL),
        if(is_repeated_guest IS NULL, 'missing is_repeated_guest', NULL),
        if(is_canceled IN (0, 1), NULL, 'invalid is_canceled')
    ) AS reason
FROM ${clean_bookings}
WHERE reason <> ''
