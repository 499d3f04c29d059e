WITH cells AS (
    SELECT *, bool_or(dataset_split = 'train') OVER (PARTITION BY indicator) AS is_known
    FROM ${input_cells}
    WHERE treatment = 'one_hot'
)
SELECT
    booking_id,
    dataset_split,
    coalesce(string_agg(indicator, ',' ORDER BY place) FILTER (is_known), '') AS active_features,
    (SELECT count(DISTINCT indicator) FROM cells WHERE is_known)::INT AS feature_count
FROM cells
GROUP BY booking_id, dataset_split
