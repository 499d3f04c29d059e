WITH cleaned AS ${clean_bookings}, bookings AS (
    SELECT row_id AS booking_id, * EXCLUDE (row_id, total_stays)
    FROM cleaned ANTI JOIN ${rejected_bookings} USING (row_id)
), parts AS (
    SELECT if(bool_or(text IS NULL), 'incomplete', dataset_split) AS part
    FROM ${input_cells}
    WHERE treatment = 'scaled'
    GROUP BY booking_id, dataset_split
), counts AS (
    SELECT
        (SELECT count(*) FROM cleaned) AS cleaned,
        (SELECT count(*) FROM ${rejected_bookings}) AS rejected,
        count(*) AS modeling_base,
        (SELECT count(*) FROM ${customer_profile_table}) AS customer_profile_table,
        (SELECT count(*) FROM ${hotel_summary_table}) AS hotel_summary_table,
        count(DISTINCT arrival_date) AS time_dimension_table,
        count(DISTINCT arrival_date) AS booking_behavior_by_arrival_date,
        (SELECT count(*) FROM ${hotel_dimension}) AS hotel_dim,
        (SELECT count(*) FROM ${customer_dimension}) AS customer_dim,
        count(DISTINCT arrival_date) AS date_dim,
        count(*) AS facts,
        count(*) AS features,
        (SELECT count(*) FROM parts WHERE part = 'incomplete') AS incomplete,
        (SELECT count(*) FROM parts WHERE part = 'train') AS train,
        (SELECT count(*) FROM parts WHERE part = 'validation') AS validation,
        (SELECT count(*) FROM parts WHERE part = 'test') AS test
    FROM bookings
)
FROM counts UNPIVOT (row_count FOR output_name IN (COLUMNS(*)))
