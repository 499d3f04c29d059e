SELECT
    source AS feature_name,
    count(DISTINCT [text]) FILTER (dataset_split = 'train') AS n_unique,
    treatment AS encoding
FROM ${plain_inputs} NATURAL LEFT JOIN ${input_cells}
WHERE treatment <> 'scaled'
GROUP BY ALL
