WITH raw AS (
    SELECT
        count(*) AS raw_rows,
        count(*) - count(children) AS children_filled,
        count(*) - count(agent) AS agent_filled,
        count(*) - count(company) AS company_filled,
        count(*) AS after_missing_fill_rows
    FROM raw_bookings
), steps AS (
    SELECT
        count(*) FILTER (measure = 'adr') AS after_adr_cleaning_rows,
        count(*) FILTER (measure = 'total_stays') AS after_stay_cleaning_rows
    FROM ${outlier_steps}
    WHERE is_inside
), cleaned AS (
    SELECT
        count(*) AS after_dedup_rows,
        count(*) AS final_rows,
        (SELECT raw_rows FROM raw) - count(*) AS removed_rows_total,
        count(*) - count(reservation_status_date) AS reservation_status_date_missing_after_convert,
        count(*) - count(arrival_date) AS arrival_date_missing_after_convert
    FROM ${clean_bookings}
)
FROM (FROM raw POSITIONAL JOIN steps POSITIONAL JOIN cleaned)
UNPIVOT (value FOR metric IN (COLUMNS(*)))
