SELECT source, count(file_name) AS files_loaded,
       coalesce(sum(rows_loaded), 0)::BIGINT AS row_count, 0::BIGINT AS rows_added_last_run
FROM source_layouts
LEFT JOIN bronze_layer_load USING (source)
GROUP BY source
