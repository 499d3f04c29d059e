WITH ranked AS (
    SELECT
        dataset_split,
        if(score IS NULL, NULL, is_canceled) AS label,
        rank() OVER (PARTITION BY dataset_split ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY dataset_split, score) - 1) / 2 AS mean_rank
    FROM (SELECT booking_id, cancellation_risk_score AS score FROM ${cancellation_risk_score})
    JOIN ${stratified_split} USING (booking_id)
)
SELECT
    dataset_split,
    count(*) FILTER (label = 1) AS positive_count,
    count(*) FILTER (label = 0) AS negative_count,
    count(*) FILTER (label IS NULL) AS unscored_count,
    (sum(mean_rank * label) - positive_count * (positive_count + 1) / 2)
        / nullif(positive_count * negative_count, 0) AS auc
FROM ranked
GROUP BY dataset_split
