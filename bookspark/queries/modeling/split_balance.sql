SELECT
    dataset_split,
    count(*) AS booking_count,
    count(*) / sum(count(*)) OVER () AS booking_share,
    sum(is_canceled)::BIGINT AS cancellation_count,
    avg(is_canceled) AS cancellation_rate
FROM ${stratified_split}
GROUP BY dataset_split
