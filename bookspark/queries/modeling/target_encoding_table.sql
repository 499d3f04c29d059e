SELECT
    source AS feature_name,
    text AS value,
    count(*) AS train_count,
    sum(is_canceled)::BIGINT AS cancellation_count,
    (cancellation_count + 20 * sum(sum(is_canceled)) OVER () / sum(count(*)) OVER ())
        / (train_count + 20) AS encoded_value
FROM ${input_cells}
WHERE treatment = 'target' AND dataset_split = 'train'
GROUP BY source, text
