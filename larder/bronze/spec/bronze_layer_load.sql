SELECT r.folder, r.file_name, s.source,
       count(v.record_id) AS records_read,
       count(v.record_id) - count(v.reason) AS rows_loaded,
       count(v.reason) AS rows_rejected
FROM landing_records r
JOIN source_layouts s ON list_contains(s.file_names, r.file_name)
LEFT JOIN record_verdicts v ON v.record_id = r.record_id
GROUP BY ALL
