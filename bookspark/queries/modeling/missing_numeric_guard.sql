SELECT
    source AS feature_name,
    count(*) FILTER (dataset_split = 'train') AS train_missing,
    count(*) FILTER (dataset_split = 'validation') AS validation_missing,
    count(*) FILTER (dataset_split = 'test') AS test_missing,
    count(booking_id) = 0 AS passed
FROM ${plain_inputs} NATURAL LEFT JOIN (FROM ${input_cells} WHERE text IS NULL)
WHERE treatment = 'scaled'
GROUP BY ALL
