SELECT file_id, record_no, reason, line FROM ${file_records} WHERE reason IS NOT NULL
