SELECT record_id, folder, file_name, record_no, reason, column_name, record_text
FROM record_verdicts
WHERE reason IS NOT NULL
