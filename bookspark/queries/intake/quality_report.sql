WITH completeness AS (
    SELECT
        count(*) AS row_count,
        33 AS column_count,
        32 AS expected_column_count,
        0 AS missing_column_count,
        1 AS extra_column_count,
        (count(*) = 0)::INT AS is_empty,
        count(*) - count(COLUMNS(* EXCLUDE (row_id))) AS "\0_missing_count"
    FROM raw_bookings
), consistency AS (
    SELECT
        count(*) FILTER (is_canceled IS NULL OR is_canceled NOT IN (0, 1)) AS target_invalid_count,
        count(*) - count(is_canceled) AS target_missing_count,
        count(*) FILTER (adr < 0) AS adr_negative_count,
        count(*) FILTER (adults < 0) AS adults_negative_count,
        count(*) FILTER (children < 0) AS children_negative_count,
        count(*) FILTER (babies < 0) AS babies_negative_count,
        count(*) FILTER (stays_in_weekend_nights < 0) AS stays_in_weekend_nights_negative_count,
        count(*) FILTER (stays_in_week_nights < 0) AS stays_in_week_nights_negative_count,
        count(*) FILTER (nights <= 0) AS total_stays_le_0_count,
        max(nights) AS total_stays_max,
        count(*) - count(status_date) AS reservation_status_date_failures,
        count(*) - count(arrival_date) AS arrival_date_failures
    FROM ${parsed_export}
), uniqueness AS (
    SELECT
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM raw_bookings))
            AS duplicate_row_count,
        0 AS id_candidate_count
    FROM raw_bookings
)
SELECT 'completeness' AS section, * FROM completeness UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'consistency', * FROM consistency UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'uniqueness', * FROM uniqueness UNPIVOT (value FOR metric IN (COLUMNS(*)))
