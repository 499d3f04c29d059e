-- Each row under each outlier step that looks at it, with the step's fences.
WITH prices AS (
    SELECT
        'adr' AS measure,
        row_id,
        adr AS value,
        stays_in_weekend_nights::BIGINT + stays_in_week_nights AS nights,
        quantile_cont(adr, 0.25) OVER () AS q1,
        quantile_cont(adr, 0.75) OVER () AS q3
    FROM raw_bookings
), stays AS (
    SELECT
        'total_stays',
        row_id,
        nights,
        nights,
        quantile_cont(nights, 0.25) OVER (),
        quantile_cont(nights, 0.75) OVER ()
    FROM prices
    WHERE value BETWEEN greatest(0, q1 - 1.5 * (q3 - q1)) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
)
SELECT
    * EXCLUDE (nights),
    q3 - q1 AS iqr,
    if(q1 IS NULL, NULL, greatest(0, q1 - 1.5 * iqr)) AS lower_bound,
    q3 + 1.5 * iqr AS upper_bound,
    coalesce(value BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9, false) AS is_inside
FROM (FROM prices UNION ALL FROM stays)
