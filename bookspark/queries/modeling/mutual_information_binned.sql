WITH binned AS (
    SELECT
        source,
        is_canceled,
        CASE
            WHEN treatment <> 'scaled' OR text IS NULL OR count(DISTINCT text) OVER input <= 20
            THEN text
            ELSE ceil(
                10 * (2 * rank() OVER (input ORDER BY number NULLS LAST) - 1
                    + count(*) OVER (PARTITION BY source, text)) / (2 * count(text) OVER input)
            )::VARCHAR
        END AS bin
    FROM ${input_cells}
    WHERE dataset_split = 'train'
    WINDOW input AS (PARTITION BY source)
), shares AS (
    SELECT
        source,
        bin,
        sum(count(*)) OVER (PARTITION BY source) AS total,
        count(*) / total AS joint,
        sum(count(*)) OVER (PARTITION BY source, bin) / total AS of_bin,
        sum(count(*)) OVER (PARTITION BY source, is_canceled) / total AS of_label
    FROM binned
    GROUP BY source, bin, is_canceled
)
SELECT
    source AS feature_name,
    count(DISTINCT [bin]) FILTER (total > 0) AS bin_count,
    greatest(sum(joint * ln(joint / (of_bin * of_label))), 0) AS mutual_information
FROM ${plain_inputs} LEFT JOIN shares USING (source)
WHERE source <> 'customer_group_key'
GROUP BY source
