-- Every value of the raw export as text, nulls included.
FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM raw_bookings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
