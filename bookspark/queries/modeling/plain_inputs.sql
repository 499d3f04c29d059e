-- The inputs that a booking has by itself, in order, and the treatment of each.
SELECT treatment, unnest(names) AS source, generate_subscripts(names, 1) AS place
FROM (
    VALUES ('scaled', [
        'lead_time', 'arrival_date_year', 'arrival_date_week_number', 'arrival_date_day_of_month',
        'stays_in_weekend_nights', 'stays_in_week_nights', 'adults', 'children', 'babies',
        'is_repeated_guest', 'previous_cancellations', 'previous_bookings_not_canceled',
        'booking_changes', 'company', 'days_in_waiting_list', 'adr', 'required_car_parking_spaces',
        'total_of_special_requests'
    ]), ('target', [
        'country', 'agent', 'hotel', 'customer_group_key'
    ]), ('one_hot', [
        'arrival_date_month', 'meal', 'market_segment', 'distribution_channel',
        'reserved_room_type', 'assigned_room_type', 'deposit_type', 'customer_type', 'city'
    ])
) AS inputs(treatment, names)
