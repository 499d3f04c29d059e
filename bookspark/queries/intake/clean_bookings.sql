WITH plausible AS (
    SELECT * REPLACE (
        coalesce(children, 0) AS children,
        coalesce(agent, 0) AS agent,
        coalesce(company, 0) AS company
    )
    FROM ${parsed_export}
    WHERE row_id IN (SELECT row_id FROM ${outlier_steps} WHERE measure <> 'adr' AND is_inside)
), firsts AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM plausible GROUP BY ALL
)
SELECT
    * EXCLUDE (nights, status_date, arrival_date) REPLACE (status_date AS reservation_status_date),
    nights::INT AS total_stays,
    arrival_date
FROM firsts
