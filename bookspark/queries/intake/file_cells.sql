-- Every field of every record under its header name, and how much wider the record is than that.
WITH lines AS ${file_lines}, cells AS (
    SELECT
        record.file_id,
        record.record_no,
        record.line,
        len(record.fields) - len(header.fields) AS surplus,
        unnest(header.fields) AS name,
        unnest(record.fields) AS field
    FROM lines AS record JOIN lines AS header USING (file_id)
    WHERE header.record_no = 0 AND record.record_no > 0
)
SELECT
    * EXCLUDE (field),
    if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field) AS text
FROM cells
