-- Every numeric input and every indicator of every train row.
WITH cells AS (FROM ${input_cells} WHERE dataset_split = 'train')
SELECT booking_id, is_canceled, source AS feature_name, number AS value
FROM cells
WHERE treatment = 'scaled'
UNION ALL
SELECT booking_id, is_canceled, feature_name, (indicator = feature_name)::DOUBLE
FROM cells
JOIN (SELECT DISTINCT source, indicator AS feature_name FROM cells) USING (source)
WHERE treatment = 'one_hot'
