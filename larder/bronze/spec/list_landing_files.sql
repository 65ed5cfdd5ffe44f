SELECT folder, file_name, sum(strlen(record_text) + 1)::BIGINT AS size_bytes
FROM landing_records
GROUP BY ALL
