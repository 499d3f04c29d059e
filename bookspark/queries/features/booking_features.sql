SELECT
    booking_id,
    stays_in_weekend_nights + stays_in_week_nights AS total_stays,
    adults + children + babies AS total_guests,
    ((children > 0 OR babies > 0) IS TRUE)::INT AS has_children_or_babies,
    (reserved_room_type IS NOT DISTINCT FROM assigned_room_type)::INT AS room_type_matched,
    ((booking_changes > 0) IS TRUE)::INT AS has_booking_changes,
    ((total_of_special_requests > 0) IS TRUE)::INT AS has_special_requests,
    ((required_car_parking_spaces > 0) IS TRUE)::INT AS has_car_parking_request,
    CASE
        WHEN lead_time > 180 THEN '181+'
        WHEN lead_time > 90 THEN '91-180'
        WHEN lead_time > 30 THEN '31-90'
        WHEN lead_time > 7 THEN '8-30'
        WHEN lead_time >= 0 THEN '0-7'
    END AS lead_time_group,
    if(total_of_special_requests >= 5, '5+', total_of_special_requests::VARCHAR)
        AS special_request_group,
    customer_group_key,
    adr * greatest(total_stays, 1) AS estimated_revenue
FROM ${keyed_bookings}
