SELECT row_id, failed_check
FROM (
    SELECT
        row_id,
        is_canceled IS NULL OR is_canceled NOT IN (0, 1) AS target_invalid,
        adr < 0 AS adr_negative,
        adults < 0 AS adults_negative,
        children < 0 AS children_negative,
        babies < 0 AS babies_negative,
        stays_in_weekend_nights < 0 AS stays_in_weekend_nights_negative,
        stays_in_week_nights < 0 AS stays_in_week_nights_negative,
        nights <= 0 AS total_stays_le_0,
        status_date IS NULL AS reservation_status_date_unreadable,
        arrival_date IS NULL AS arrival_date_unreadable
    FROM ${parsed_export}
) UNPIVOT (fails FOR failed_check IN (COLUMNS(* EXCLUDE (row_id))))
WHERE fails
