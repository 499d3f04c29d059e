SELECT
    f.booking_id, f.hotel_id, f.customer_id, f.date_id,
    h.hotel_id IS NULL AS hotel_missing,
    c.customer_id IS NULL AS customer_missing,
    d.date_id IS NULL AS date_missing
FROM booking_facts AS f
LEFT JOIN hotel_dim AS h ON f.hotel_id = h.hotel_id
LEFT JOIN customer_dim AS c ON f.customer_id = c.customer_id
LEFT JOIN date_dim AS d ON f.date_id = d.date_id
WHERE hotel_missing OR customer_missing OR date_missing
