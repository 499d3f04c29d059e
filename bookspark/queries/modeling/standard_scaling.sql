WITH standardised AS (
    SELECT
        booking_id,
        dataset_split,
        source,
        (number - avg(known) OVER input)
            / if(min(known) OVER input < max(known) OVER input, stddev_pop(known) OVER input, 1)
            AS value
    FROM (SELECT *, if(dataset_split = 'train', number, NULL) AS known FROM ${input_cells})
    WHERE treatment = 'scaled'
    WINDOW input AS (PARTITION BY source)
)
FROM standardised PIVOT (any_value(value) AS scaled FOR source IN (
    'lead_time', 'arrival_date_year', 'arrival_date_week_number', 'arrival_date_day_of_month',
    'stays_in_weekend_nights', 'stays_in_week_nights', 'adults', 'children', 'babies',
    'is_repeated_guest', 'previous_cancellations', 'previous_bookings_not_canceled',
    'booking_changes', 'company', 'days_in_waiting_list', 'adr', 'required_car_parking_spaces',
    'total_of_special_requests'
))
