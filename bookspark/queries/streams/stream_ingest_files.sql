WITH records AS (
    SELECT file_id, count(*) - count(reason) AS accepted, count(reason) AS quarantined
    FROM ${file_records}
    GROUP BY file_id
)
SELECT
    make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date,
    count(*) AS file_count,
    count(*) FILTER (NOT is_valid) AS rejected_file_count,
    coalesce(sum(accepted), 0)::BIGINT AS accepted_count,
    coalesce(sum(quarantined), 0)::BIGINT AS quarantined_count
FROM booking_files JOIN ${file_schema_check} USING (file_id) LEFT JOIN records USING (file_id)
GROUP BY ALL
