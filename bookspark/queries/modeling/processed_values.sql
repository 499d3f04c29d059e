-- Every processed feature of every complete booking, constant ones included.
WITH candidates AS (
    SELECT * EXCLUDE (is_canceled, reservation_status, reservation_status_date, arrival_date)
    FROM ${build_feature_table}
), treatments AS (
    SELECT
        source,
        CASE
            WHEN source IN ('country', 'agent', 'hotel', 'customer_group_key') THEN 'target'
            WHEN type = 'VARCHAR' THEN 'one_hot'
            ELSE 'scaled'
        END AS treatment
    FROM (SELECT typeof(any_value(COLUMNS(*))) FROM candidates)
    UNPIVOT (type FOR source IN (COLUMNS(*)))
), cells AS (
    FROM (SELECT booking_id, COLUMNS(* EXCLUDE (booking_id))::VARCHAR FROM candidates)
    UNPIVOT INCLUDE NULLS (text FOR source IN (COLUMNS(* EXCLUDE (booking_id))))
), complete AS (
    SELECT
        *,
        dataset_split = 'train' AS is_train,
        try_cast(text AS DOUBLE) AS number,
        trim(
            regexp_replace(
                source || '_' || coalesce(text, 'nan'), '[^\w\x{4E00}-\x{9FFF}]+', '_', 'g'
            ),
            '_'
        ) AS indicator
    FROM cells JOIN treatments USING (source) JOIN ${stratified_split} USING (booking_id)
    QUALIFY NOT bool_or(treatment = 'scaled' AND text IS NULL) OVER (PARTITION BY booking_id)
)
SELECT
    booking_id, is_canceled, dataset_split, source,
    source || '_scaled' AS feature_name,
    (number - avg(number) FILTER (is_train) OVER (PARTITION BY source))
        / nullif(stddev_pop(number) FILTER (is_train) OVER (PARTITION BY source), 0) AS value
FROM complete
WHERE treatment = 'scaled'
UNION ALL
SELECT
    booking_id, is_canceled, dataset_split, source,
    source || '_target_encoded',
    (
        count(*) FILTER (is_train AND is_canceled = 1) OVER (PARTITION BY source, text)
            + 20 * avg(is_canceled) FILTER (is_train) OVER ()
    ) / (count(*) FILTER (is_train) OVER (PARTITION BY source, text) + 20)
FROM complete
WHERE treatment = 'target'
UNION ALL
SELECT booking_id, is_canceled, dataset_split, source, name, (indicator = name)::DOUBLE
FROM complete
JOIN (SELECT DISTINCT source, indicator AS name FROM complete WHERE is_train) USING (source)
WHERE treatment = 'one_hot'
