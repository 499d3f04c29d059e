WITH counts AS (
    SELECT
        'hotel_dim' AS table_name,
        count(*) - count(DISTINCT hotel_id) AS primary_key,
        count(*) - count(DISTINCT row(hotel, city)) AS natural_key,
        count(*) - count(hotel) AS "not_null:hotel"
    FROM hotel_dim
    UNION ALL BY NAME
    SELECT
        'customer_dim' AS table_name,
        count(*) - count(DISTINCT customer_id) AS primary_key,
        count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (customer_id)))) AS natural_key,
        count(*) - count(COLUMNS(* EXCLUDE (customer_id))) AS "not_null:\0"
    FROM customer_dim
    UNION ALL BY NAME
    SELECT
        'date_dim' AS table_name,
        count(*) - count(DISTINCT date_id) AS primary_key,
        count(*) - count(DISTINCT row(arrival_date)) AS natural_key,
        count(*) - count(arrival_date) AS "not_null:arrival_date"
    FROM date_dim
    UNION ALL BY NAME
    SELECT
        'booking_facts' AS table_name,
        count(*) - count(DISTINCT booking_id) AS primary_key,
        count(*) - count(COLUMNS('^(hotel_id|customer_id|date_id|is_canceled)$')) AS "not_null:\0",
        count(hotel_id) FILTER (hotel_id NOT IN (SELECT hotel_id FROM hotel_dim))
            AS "foreign_key:hotel_id",
        count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_dim))
            AS "foreign_key:customer_id",
        count(date_id) FILTER (date_id NOT IN (SELECT date_id FROM date_dim))
            AS "foreign_key:date_id"
    FROM booking_facts
)
FROM counts UNPIVOT (violation_count FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
