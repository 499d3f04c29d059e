-- Every plain input of every booking: as text, as a number and as the name of an indicator.
WITH cells AS (
    FROM (SELECT booking_id, COLUMNS(* EXCLUDE (booking_id))::VARCHAR FROM ${keyed_bookings})
    UNPIVOT INCLUDE NULLS (text FOR source IN (COLUMNS(* EXCLUDE (booking_id))))
)
SELECT
    *,
    try_cast(text AS DOUBLE) AS number,
    trim(
        regexp_replace(
            source || '_' || coalesce(text, 'nan'), '[^\w\x{4E00}-\x{9FFF}]+', '_', 'g'
        ),
        '_'
    ) AS indicator
FROM cells JOIN ${plain_inputs} USING (source) JOIN ${stratified_split} USING (booking_id)
