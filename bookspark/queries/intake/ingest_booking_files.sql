SELECT
    file_id,
    record_no,
    cell['hotel'] AS hotel,
    cell['is_canceled']::INT AS is_canceled,
    cell['lead_time']::INT AS lead_time,
    cell['arrival_date_year']::INT AS arrival_date_year,
    cell['arrival_date_month'] AS arrival_date_month,
    cell['arrival_date_week_number']::INT AS arrival_date_week_number,
    cell['arrival_date_day_of_month']::INT AS arrival_date_day_of_month,
    cell['stays_in_weekend_nights']::INT AS stays_in_weekend_nights,
    cell['stays_in_week_nights']::INT AS stays_in_week_nights,
    cell['adults']::INT AS adults,
    cell['children']::INT AS children,
    cell['babies']::INT AS babies,
    cell['meal'] AS meal,
    cell['country'] AS country,
    cell['market_segment'] AS market_segment,
    cell['distribution_channel'] AS distribution_channel,
    cell['is_repeated_guest']::INT AS is_repeated_guest,
    cell['previous_cancellations']::INT AS previous_cancellations,
    cell['previous_bookings_not_canceled']::INT AS previous_bookings_not_canceled,
    cell['reserved_room_type'] AS reserved_room_type,
    cell['assigned_room_type'] AS assigned_room_type,
    cell['booking_changes']::INT AS booking_changes,
    cell['deposit_type'] AS deposit_type,
    cell['agent']::BIGINT AS agent,
    cell['company']::BIGINT AS company,
    cell['days_in_waiting_list']::INT AS days_in_waiting_list,
    cell['customer_type'] AS customer_type,
    cell['adr']::DOUBLE AS adr,
    cell['required_car_parking_spaces']::INT AS required_car_parking_spaces,
    cell['total_of_special_requests']::INT AS total_of_special_requests,
    cell['reservation_status'] AS reservation_status,
    cell['reservation_status_date'] AS reservation_status_date,
    cell['city'] AS city
FROM ${file_records}
WHERE reason IS NULL
